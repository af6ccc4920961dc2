"""Sessions, link ranking, sketches and models checked against brute force or held-out quality."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import duckdb_over, duckdb_rows, scale_dir

from weblog_analytics.operators import graph, models, percentiles, sessions, sketches
from weblog_analytics.plans import analytics, batch_reports, learning
from weblog_analytics.sources import tables

T0 = dt.datetime(2024, 3, 10, 23, 0, tzinfo=dt.timezone.utc)
SCHEMA = ("file_id long, line_no int, ip_address string, method string, endpoint string, "
          "response_code int, content_size long, event_time timestamp")


def visits(seed=3, n=600):
    """Made-up requests: a few clients, gaps around 30 minutes, times crossing hour and day edges."""
    rnd = random.Random(seed)
    rows, t = [], {}
    for i in range(n):
        ip = rnd.choice(["a", "b", "c", "d"])
        t[ip] = t.get(ip, T0) + dt.timedelta(seconds=rnd.choice([5, 60, 1799, 1800, 1801, 3600, 7200]))
        rows.append((1, i + 1, ip, rnd.choice(["GET", "GET", "POST"]), rnd.choice(["/x", "/y?q=1", "/y", "/z"]),
                     rnd.choice([200, 200, 304, 404]), rnd.randint(0, 100), t[ip]))
    return rows


def brute_sessions(rows, gap=1800):
    out = Counter()
    for ip in {r[2] for r in rows}:
        mine = sorted((r for r in rows if r[2] == ip), key=lambda r: (r[7], r[0], r[1]))
        start = prev = None
        for r in mine:
            if prev is None or (r[7] - prev).total_seconds() > gap:
                start = r[7]
            out[(ip, start)] += 1
            prev = r[7]
    return out


def test_visits_match_brute_force(spark):
    rows = visits()
    got = sessions.client_sessions(spark.createDataFrame(rows, SCHEMA)).withColumn("start", F.unix_micros("session_start"))
    expected = {(ip, int(start.timestamp() * 1_000_000)): n for (ip, start), n in brute_sessions(rows).items()}
    assert {(r.ip_address, r.start): r.requests for r in got.collect()} == expected


def test_transitions_follow_visits_of_all_requests(spark):
    rows = visits(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    moves, holders = Counter(), {}
    for ip in {r[2] for r in rows}:
        mine = sorted((r for r in rows if r[2] == ip), key=lambda r: (r[7], r[0], r[1]))
        visit, prev_time, prev_view = 0, None, None
        for r in mine:
            if prev_time is not None and (r[7] - prev_time).total_seconds() > 1800:
                visit, prev_view = visit + 1, None
            prev_time = r[7]
            if r[3] == "GET" and 200 <= r[5] <= 399:
                page = r[4].split("?")[0]
                if prev_view is not None and prev_view != page:
                    moves[(prev_view, page)] += 1
                    holders.setdefault((prev_view, page), set()).add((ip, visit))
                prev_view = page
    for slice_seconds in (5, 60, 1800):
        got = sessions.endpoint_transitions(df, slice_seconds=slice_seconds).collect()
        assert Counter({(r.from_endpoint, r.to_endpoint): r.transitions for r in got}) == moves
        assert {(r.from_endpoint, r.to_endpoint): r.sessions for r in got} == {k: len(v) for k, v in holders.items()}


def test_transitions_of_one_busy_client(spark):
    """200,000 made-up requests of one client within half an hour, alternating between two pages."""
    df = spark.range(200_000).select(
        F.lit(1).cast("long").alias("file_id"), F.col("id").cast("int").alias("line_no"), F.lit("probe").alias("ip_address"),
        F.lit("GET").alias("method"), F.concat(F.lit("/"), F.col("id") % 2).alias("endpoint"), F.lit(200).alias("response_code"),
        F.timestamp_micros(F.lit(1_710_000_000_000_000) + F.col("id") * 9000).alias("event_time"))
    got = {r.from_endpoint: (r.transitions, r.sessions) for r in sessions.endpoint_transitions(df).collect()}
    assert got == {"/0": (100_000, 1), "/1": (99_999, 1)}


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 5), ("e", "a", 1)]
    df = spark.createDataFrame(edges, "from_endpoint string, to_endpoint string, transitions long")
    got = {r.endpoint: r.score for r in graph.endpoint_rank(df).collect()}
    names = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, t, c in edges:
        w[idx[s], idx[t]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    for name in names:
        assert math.isclose(got[name], r[idx[name]], rel_tol=1e-5)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_pagerank_reports_scores_that_did_not_settle(spark):
    df = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("c", "a", 1)], "from_endpoint string, to_endpoint string, transitions long")
    with pytest.raises(RuntimeError, match="settle"):
        graph.pagerank(df, max_iterations=10)


def test_heavy_hitters_guarantees(spark):
    rnd = random.Random(1)
    # Made-up traffic: one address sends a third of the requests, a few send 1-3%.
    items = ["hot"] * 3000 + [f"warm{i}" for i in range(4) for _ in range(100 + 60 * i)]
    items += [f"cold{rnd.randint(0, 3000)}" for _ in range(5000)]
    df = spark.createDataFrame([(x,) for x in items], "ip_address string").repartition(7)
    got = {r.ip_address: r.hits for r in sketches.heavy_hitters(df, "ip_address", 0.01, k=300).collect()}
    true = Counter(items)
    n = len(items)
    for ip, c in true.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    for ip, est in got.items():
        assert true[ip] - n / 301 <= est <= true[ip]


def test_heavy_clients_job_within_bounds(spark):
    data_dir = scale_dir("sf0.01")
    got = {r.ip_address: r.hits for r in learning.approx_heavy_clients(spark, data_dir).collect()}
    exact = {r.ip_address: r.hits for r in batch_reports.ip_counts(spark, data_dir).collect()}
    n = sum(exact.values())
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    assert all(abs(got[ip] - exact[ip]) <= 0.001 * n for ip in got)


def test_approx_distinct_clients_within_five_percent(spark):
    data_dir = scale_dir("sf0.1")
    approx = {r.day: r.clients for r in analytics.approx_distinct_clients_daily(spark, data_dir).collect()}
    exact = {r.day: r.clients for r in analytics.distinct_clients_daily(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for day, c in exact.items():
        assert approx[day] == c if c < 100 else abs(approx[day] - c) <= 0.05 * c


def test_approx_percentiles_within_rank_error(spark):
    records = batch_reports.line_records(spark, scale_dir("sf0.01"))
    approx = {r.response_code: r for r in percentiles.approx_size_percentiles(records).collect()}
    sizes = {}
    for r in records.select("response_code", "content_size").collect():
        sizes.setdefault(r.response_code, []).append(r.content_size)
    for code, values in sizes.items():
        values.sort()
        n = len(values)
        for name, q in percentiles.QUANTILES:
            target = math.ceil(q * n)
            v = approx[code][name]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (code, name)


def test_exact_percentiles_brute_force(spark):
    rows = [(c, s) for c in (200, 404) for s in random.Random(c).choices(range(50), k=137)]
    df = spark.createDataFrame(rows, "response_code int, content_size long")
    got = {r.response_code: r for r in percentiles.size_percentiles(df).collect()}
    for code in (200, 404):
        values = sorted(s for c, s in rows if c == code)
        for name, q in percentiles.QUANTILES:
            assert got[code][name] == values[math.ceil(q * len(values)) - 1]


def test_bot_classifier_held_out_auc(spark):
    data_dir = scale_dir("sf0.1")
    lines = batch_reports.rec.parse_lines(tables.access_lines(spark, data_dir), keep=["value"])
    scores, auc = models.bot_classifier(models.client_profiles(lines), tables.client_flags(spark, data_dir))
    assert auc >= 0.75
    assert scores.where((F.col("p_bot") < 0) | (F.col("p_bot") > 1)).count() == 0
    assert scores.count() == batch_reports.ip_counts(spark, data_dir).count()


def test_forecast_backtest_error(spark):
    records = batch_reports.line_records(spark, scale_dir("sf0.1"))
    history = models.hourly_series(records, learning.HISTORY_START, learning.FORECAST_DAY)
    cut = learning.BACKTEST_START.replace(tzinfo=dt.timezone.utc)
    train, actual = history.where(F.col("hour") < cut), history.where(F.col("hour") >= cut)
    assert actual.count() == 168
    assert models.mape(models.seasonal_forecast(train, actual.select("hour")), actual) <= 0.25
    forecast = learning.traffic_forecast(spark, scale_dir("sf0.1"))
    assert forecast.count() == 24 and forecast.where(F.col("predicted") < 0).count() == 0


def test_duplicate_records_duckdb_odd_rows(spark):
    odd = scale_dir("sf0.001").replace("sf0.001", "odd")
    got = sorted(tuple(r) for r in analytics.duplicate_records(spark, odd).collect())
    expected = sorted(duckdb_rows(duckdb_over(odd), analytics.DUCKDB_DUPLICATE_RECORDS).elements())
    assert got == expected


def test_client_clusters_cover_every_address_once(spark):
    data_dir = scale_dir("sf0.01")
    clusters = learning.client_clusters(spark, data_dir).collect()
    addresses = {r.ip_address for r in batch_reports.ip_counts(spark, data_dir).collect()}
    assert sorted(r.ip_address for r in clusters) == sorted(addresses)
    sizes = Counter(r.cluster for r in clusters)
    assert all(r.cluster_size == sizes[r.cluster] for r in clusters)
    assert sorted(sizes) == list(range(len(sizes))) and 3 <= len(sizes) <= 6
