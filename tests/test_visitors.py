"""Visitors, recommendations, searches, referrers and pseudonyms on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import hmac
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from support import scale_dir

from weblog_analytics.functions.pseudonyms import PSEUDONYM_DIGITS, pseudonyms
from weblog_analytics.operators import clients, recommendations, sessions, traffic
from weblog_analytics.plans import batch_reports, export_jobs
from weblog_analytics.sources import records as rec

RECORD = "ip_address string, user_id string, endpoint string"


def test_chains_of_addresses_are_one_visitor(spark):
    """Made-up logins: a chain over 40 addresses, a user shared by many, and addresses without users."""
    chain = [(f"10.0.0.{i + step}", f"u{i}") for i in range(39) for step in (0, 1)]
    shared = [(f"c{i}", "everyone") for i in range(50)] + [("c7", "other"), ("c7", "other")]
    alone = [("z", "-"), ("z", "-"), ("10.0.0.5", "-"), ("uz", "a"), ("A", "a")]
    rows = [(ip, user, "/") for ip, user in chain + shared + alone]
    got = {r.ip_address: tuple(r)[1:] for r in clients.visitor_groups(spark.createDataFrame(rows, RECORD)).collect()}
    assert len(got) == len({r[0] for r in rows})
    assert all(got[f"10.0.0.{i}"][:3] == ("10.0.0.0", 40, 39) for i in range(40))
    assert got["10.0.0.5"][3] == 3
    assert all(got[f"c{i}"][:3] == ("c0", 50, 2) for i in range(50)) and got["c7"][3] == 3
    assert got["z"] == ("z", 1, 0, 2)
    assert got["A"] == ("A", 2, 1, 1) and got["uz"] == ("A", 2, 1, 1)


def _brute_force(visits: dict, k: int) -> set:
    together = Counter(pair for pages in visits.values() for pair in itertools.permutations(pages, 2))
    rows = set()
    for page in {a for a, _ in together}:
        others = sorted((-n, b) for (a, b), n in together.items() if a == page and n >= 2)
        rows |= {(page, rank + 1, b, -n) for rank, (n, b) in enumerate(others[:k])}
    return rows


@pytest.mark.parametrize(("long_visit", "block"), [(1000, 8), (6, 8), (1, 3), (6, 1024)])
def test_recommendations_do_not_depend_on_how_visits_are_counted(spark, long_visit, block):
    """Made-up visits, some of crawlers that see nearly every page."""
    rng = random.Random(3)
    pages = [f"/p{i}" for i in range(40)]
    visits = {i: set(rng.sample(pages, rng.choice([1, 2, 3, 5, 9]))) for i in range(60)}
    visits |= {100 + i: set(rng.sample(pages, 35)) | {f"/only{i}"} for i in range(3)}
    rows = [(str(v), v, p) for v, held in visits.items() for p in held]
    table = spark.createDataFrame(rows, "ip_address string, session_start long, page string")
    got = recommendations.also_viewed(table, k=4, long_visit=long_visit, block=block).collect()
    assert {tuple(r) for r in got} == _brute_force(visits, 4) and len(got) == len(set(got))


def test_no_visits_no_recommendations(spark):
    table = spark.createDataFrame([], "ip_address string, session_start long, page string")
    assert recommendations.also_viewed(table).count() == 0


def _requests(spark, rows):
    """Made-up requests of (address, time, method, endpoint, code)."""
    return spark.createDataFrame(rows, "ip_address string, t string, method string, endpoint string, response_code int").withColumn(
        "event_time", F.to_timestamp(F.concat("t", F.lit("+00:00"))))


def test_pages_seen_after_the_order_get_no_credit(spark):
    day = "2024-03-10 "
    rows = [("a", day + "10:00:00", "GET", "/home?x=1", 200), ("a", day + "10:20:00", "GET", "/cart", 304),
            ("a", day + "10:40:00", "POST", "/buy?id=1", 201), ("a", day + "10:40:00", "GET", "/same", 200),
            ("a", day + "10:40:01", "GET", "/thanks", 200), ("a", day + "10:41:00", "POST", "/buy", 200), ("a", day + "10:42:00", "GET", "/home", 200),
            ("a", day + "12:00:00", "GET", "/thanks", 200), ("b", day + "10:00:00", "GET", "/home", 200), ("b", day + "10:01:00", "POST", "/buy", 500),
            ("c", None, "GET", "/never", 200)]
    got = {r.page: tuple(r)[1:] for r in sessions.conversion_by_page(_requests(spark, rows + rows[:3]), "/buy").collect()}
    assert got == {"/home": (2, 1, 0.5), "/cart": (1, 1, 1.0), "/same": (1, 1, 1.0), "/thanks": (1, 0, 0.0)}


def test_visits_count_in_every_hour_they_touch(spark):
    day = "2024-03-10 "
    times = {"a": ["09:50:00", "10:15:00", "10:40:00", "11:00:00"], "b": ["10:40:00"], "c": ["10:50:00", "10:55:00"], "d": ["10:55:00", "12:59:59"]}
    rows = [(ip, day + t, "GET", "/", 200) for ip, held in times.items() for t in held]
    got = sessions.concurrent_visits(_requests(spark, rows)).select(F.hour(F.to_utc_timestamp("hour", F.current_timezone())), "visits", "peak",
                                                                    F.unix_seconds("peak_at") % 86400).collect()
    assert {tuple(r) for r in got} == {(9, 1, 1, 35400), (10, 4, 3, 39300), (11, 1, 1, 39600), (12, 1, 1, 46799)}


def test_clients_return_by_week(spark):
    """Sunday and Monday are different weeks; a clock that was never set founds no cohort."""
    times = {"a": ["1970-01-01", "2024-03-10", "2024-03-11", "2024-03-25"], "b": ["2024-03-04", "2024-03-04"], "c": ["2024-03-11"]}
    rows = [(ip, t + " 00:00:00", "GET", "/", 200) for ip, held in times.items() for t in held]
    got = clients.client_retention(_requests(spark, rows)).collect()
    assert {(str(r[0]), *r[1:]) for r in got} == {
        ("2024-03-04", 0, 2, 1.0), ("2024-03-04", 1, 1, 0.5), ("2024-03-04", 3, 1, 0.5), ("2024-03-11", 0, 1, 1.0)}


def test_search_terms_read_every_encoding(spark):
    """Made-up searches; the broken ones are damaged on purpose."""
    asked = ["/s?q=caf%C3%A9", "/s?a=1&q=CAF%c3%89&q=no", "/s?q=++Caf%C3%A9%20", "/s?q=a%2Bb+%20+c#&q=d", "/s?x#&q=no",
             "/s?q=100%", "/s?q=%zz", "/s?q=%+1", "/s?q=%E9", "/s?q=%ED%A0%80", "/s?q=", "/s?q=+%20", "/s", "/s?Q=x", "/s?qq=x",
             "/s?b?q=no&q=%3Fyes%26", "/s?q=%25%34%31"]
    rows = [(f"ip{i % 2}", "-", e) for i, e in enumerate(asked)]
    got = {r.term: (r.searches, r.clients) for r in traffic.search_terms(spark.createDataFrame(rows, RECORD)).collect()}
    assert got == {"café": (3, 2), "a+b c": (1, 1), "?yes&": (1, 1), "%41": (1, 1)}


def test_referrers_are_read_right_behind_the_grammar(spark):
    """Made-up log lines with and without a readable referrer."""
    line = '192.0.2.1 - - [10/Mar/2024:12:00:05 +0000] "GET /gone HTTP/1.1" 404 5'
    tails = {' "https://a.example/x y?q=1" "agent"': "https://a.example/x y?q=1", ' "r" ': "r", "": None, ' "-" "agent"': None,
             ' "" "agent"': None, ' "cut short': None, '  "two spaces" "agent"': None, 'x "behind text"': None, "\r": None}
    lines = spark.createDataFrame([(line + tail,) for tail in tails] + [("no line",)], "value string")
    got = rec.referred_records(lines).collect()
    assert Counter(r.referrer for r in got) == Counter(r for r in tails.values() if r)
    assert all(r.endpoint == "/gone" and r.event_time is not None and r.date_time == "10/Mar/2024:12:00:05 +0000" for r in got)


@pytest.mark.parametrize("key", [b"k" * 16, bytes(range(64)), b"long" * 30])
def test_pseudonyms_are_keyed_hashes(spark, key):
    of = pseudonyms(spark, key)
    rows = spark.createDataFrame([("192.0.2.1",), ("Zoë",), ("",)], "name string").select(
        "name", of(F.col("name"), "user").alias("hidden"))
    plan = rows._jdf.queryExecution().toString()
    assert key.hex()[:16].upper() not in plan.upper() and bytes(b ^ 0x36 for b in key).hex()[:16].upper() not in plan.upper()
    for name, hidden in rows.collect():
        assert hidden == hmac.new(key, f"user:{name}".encode(), hashlib.sha256).hexdigest()[:PSEUDONYM_DIGITS]


def test_a_short_key_is_refused(spark):
    with pytest.raises(ValueError):
        pseudonyms(spark, b"short")


def test_anonymized_logs_keep_their_statistics(spark, scratch):
    data_dir, out = scale_dir("sf0.01"), os.path.join(scratch, "out")
    rows = export_jobs.anonymized_export(spark, data_dir, key=b"0123456789abcdef", out_dir=out).cache()
    records = batch_reports.line_records(spark, data_dir)
    exported = rec.parse_lines(spark.read.text(out))
    assert spark.read.text(out).count() == exported.count() == rows.count() == records.count()
    measures = [F.count_distinct("ip_address"), F.count_distinct("user_id"), F.sum("content_size"), F.sum("response_code"),
                F.count_if(F.col("user_id") == "-")]
    assert records.agg(*measures).first() == exported.agg(*measures).first()
    pairs = records.join(rows.select("file_id", "line_no", F.col("ip_address").alias("hidden")), ["file_id", "line_no"])
    assert pairs.select("ip_address", "hidden").distinct().count() == records.select("ip_address").distinct().count()
    assert exported.where("client_identd <> '-' OR endpoint LIKE '%?%'").count() == 0
    again = export_jobs.anonymized_export(spark, data_dir, key=b"0123456789abcdef")
    assert again.exceptAll(rows.select(*again.columns)).count() == 0
    assert export_jobs.anonymized_export(spark, data_dir).join(rows, "ip_address").count() == 0
