"""Boundaries of the four statistics: truncated average, threshold, caps, ties and empty input."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from weblog_analytics.operators import counts, statistics, traffic, windows
from weblog_analytics.plans.sql_reports import LOG_STATISTICS_SQL, register_logs

SCHEMA = "ip_address string, endpoint string, response_code int, content_size bigint, event_time timestamp"


def records(spark, rows):
    return spark.createDataFrame(
        [Row(ip_address=ip, endpoint=ep, response_code=code, content_size=size, event_time=None)
         for ip, ep, code, size in rows], SCHEMA)


def by_dimension(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.dimension, []).append(r)
    for rows in out.values():
        rows.sort(key=lambda r: r.rank)
    return out


def test_average_truncates(spark):
    s = by_dimension(statistics.log_statistics(records(spark, [("a", "/x", 200, 1), ("a", "/x", 200, 2),
                                                                ("a", "/x", 200, 2)])))
    total = s["all"][0]
    assert (total.hits, total.size_sum, total.size_min, total.size_max, total.size_avg) == (3, 5, 1, 2, 1)


def test_threshold_is_strict(spark):
    rows = [("nine", "/x", 200, 1)] * 9 + [("ten", "/x", 200, 1)] * 10 + [("eleven", "/x", 200, 1)] * 11
    s = by_dimension(statistics.log_statistics(records(spark, rows)))
    assert [r.key for r in s["ip_address"]] == ["eleven"]
    assert [r.ip_address for r in counts.frequent_ips(records(spark, rows)).collect()] == ["eleven"]


def test_address_cap_keeps_first_in_string_order(spark):
    rows = [(f"10.0.0.{i:03d}", "/x", 200, 1) for i in range(101) for _ in range(11)]
    s = by_dimension(statistics.log_statistics(records(spark, rows)))
    assert [r.key for r in s["ip_address"]] == [f"10.0.0.{i:03d}" for i in range(100)]
    assert [r.rank for r in s["ip_address"]] == list(range(1, 101))


def test_top_endpoints_break_ties_by_name(spark):
    rows = [(f"c{i}", f"/e{i:02d}", 200, 1) for i in range(1, 13)]
    s = by_dimension(statistics.log_statistics(records(spark, rows)))
    assert [r.key for r in s["endpoint"]] == [f"/e{i:02d}" for i in range(1, 11)]


def test_top_and_bottom_endpoints(spark):
    rows = [(f"c{i}", f"/e{i:02d}", 200, 1) for i in range(1, 13) for _ in range(i)]
    df = records(spark, rows)
    top = [r.endpoint for r in counts.top_endpoints(df).orderBy("rank").collect()]
    bottom = [r.endpoint for r in counts.bottom_endpoints(df).orderBy("rank").collect()]
    assert top == [f"/e{i:02d}" for i in range(12, 2, -1)]
    assert bottom == [f"/e{i:02d}" for i in range(1, 11)]


def test_empty_input_gives_one_total_row(spark):
    s = statistics.log_statistics(records(spark, [])).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.dimension, r.key, r.hits, r.size_sum, r.size_min, r.size_max, r.size_avg, r.rank) == (
        "all", "", 0, None, None, None, None, 1)


def test_null_sizes_are_skipped(spark):
    s = by_dimension(statistics.log_statistics(records(spark, [("a", "/x", 304, None), ("a", "/x", 200, 7),
                                                                ("a", "/x", 200, 8)])))
    total = s["all"][0]
    assert (total.hits, total.size_sum, total.size_avg) == (3, 15, 7)
    code_304 = [r for r in s["response_code"] if r.key == "304"][0]
    assert (code_304.hits, code_304.size_sum, code_304.size_avg) == (1, None, None)


def test_sql_answer_equals_dataframe_answer(spark):
    rows = [(f"10.0.0.{i % 7}", f"/p{i % 13}", 200 + 100 * (i % 4), i) for i in range(300)]
    df = records(spark, rows)
    register_logs(df.selectExpr("*", "'' AS client_identd", "'' AS user_id", "'' AS date_time",
                                "'' AS method", "'' AS protocol"))
    args = {"threshold": 10, "ip_cap": 100, "code_cap": 1000, "top_k": 10}
    via_sql = sorted(tuple(r) for r in spark.sql(LOG_STATISTICS_SQL, args=args).collect())
    via_df = sorted(tuple(r) for r in statistics.log_statistics(df).collect())
    assert via_sql == via_df


def test_dense_global_rank_numbers_every_row(spark):
    df = spark.range(5000).selectExpr("id", "id % 37 AS k").repartition(7)
    ranked = counts.dense_global_rank(df, [df.k.desc(), df.id.asc()]).collect()
    expected = sorted(((r.k, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(ranked, key=lambda r: r.rank)
    assert [r.rank for r in got] == list(range(1, 5001))
    assert [(r.k, r.id) for r in got] == expected


def test_global_rank_keeps_rows_with_columns_outside_the_order(spark):
    made = spark.range(300_000).selectExpr("hash(id) AS k", "id", "repeat(cast(id % 97 AS string), 20) AS extra")
    ranked = counts.dense_global_rank(made.repartition(7), [F.col("k").asc(), F.col("id").asc()])
    got = ranked.agg(F.count("*"), F.min("rank"), F.max("rank"), F.countDistinct("rank"), F.countDistinct("id")).first()
    assert tuple(got) == (300_000, 1, 300_000, 300_000, 300_000)


def _failing(spark, minutes):
    """Made-up records: five server errors in each given minute since 2024-01-01."""
    return spark.createDataFrame([(m,) for m in minutes], "m long").selectExpr(
        "timestamp_seconds(1704067200 + m * 60) AS event_time", "500 AS response_code", "explode(sequence(1, 5)) AS n")


def test_error_bursts_cross_midnight(spark):
    minutes = [3, 4, 1438, 1439, *range(1440, 2880), 2880, 2882, 5759, 5761]
    got = {int(r.minute.timestamp()) // 60: int(r.burst_start.timestamp()) // 60
           for r in traffic.error_bursts(_failing(spark, minutes)).collect()}
    begin = min(got) - 3
    expected, start = {}, None
    for m in minutes:
        start = start if m - 1 in expected else m
        expected[m] = start
    assert {m - begin: s - begin for m, s in got.items()} == expected


def test_isolated_minutes_start_their_own_burst(spark):
    made = spark.range(0, 1_000_000, 2).selectExpr(
        "timestamp_seconds(id * 60) AS event_time", "500 AS response_code")
    bursts = traffic.error_bursts(made, min_errors=1)
    assert tuple(bursts.agg(F.count("*"), F.count_if(F.col("minute") == F.col("burst_start"))).first()) == (500_000, 500_000)


def test_all_frequent_addresses_of_a_window(spark):
    """150 made-up addresses with 11 requests each inside one window, and one with 10."""
    requests = [(f"10.0.0.{i}", n) for i in range(150) for n in range(11)] + [("quiet", n) for n in range(10)]
    df = spark.createDataFrame(requests, "ip_address string, n int").withColumn(
        "event_time", F.timestamp_seconds(F.lit(1_710_000_000) + F.col("n") % 10))
    rows = windows.window_frequent_ips(df).collect()
    assert len(rows) == 150 * 3 and {r.hits for r in rows} == {11}
    assert len({r.ip_address for r in rows}) == 150
