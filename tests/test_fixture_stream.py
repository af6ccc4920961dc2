"""A hand-worked stream of five small files: running totals, restart, windows and the final comparison."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from weblog_analytics.operators import statistics
from weblog_analytics.operators.windows import window_statistics
from weblog_analytics.sources.records import parse_lines
from weblog_analytics.sources import tables
from weblog_analytics.streaming import ingest, running
from weblog_analytics.streaming.feed import latest_batch

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up requests from one address: (second after T0, endpoint, code, size), one list per file.
FILES = [
    [(1, "/a", 200, 1), (5, "/a", 200, 100)],
    [(10, "/b", 404, 50)],
    [(65, "/a", 200, 20)],
    [(70, "/c", 500, 30)],
    [(2, "/b", 200, 7)],
]


def line(second, endpoint, code, size):
    stamp = (T0 + dt.timedelta(seconds=second)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'192.0.2.1 - - [{stamp}] "GET {endpoint} HTTP/1.1" {code} {size}'


def write_file(spark, folder, index):
    rows = [(index * 100 + i, T0 + dt.timedelta(seconds=r[0]), "edge-1", line(*r)) for i, r in enumerate(FILES[index])]
    spark.createDataFrame(rows, tables.FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{index}")


def totals_by_batch(spark, work):
    published = spark.read.parquet(f"{work}/published").where(F.col("dimension") == "all")
    return [(r.hits, r.size_sum, r.size_min, r.size_max) for r in published.orderBy("batch_id").collect()]


def test_running_totals_across_a_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    work = os.path.join(scratch, "running")
    for i in range(2):
        write_file(spark, feed, i)
    running.run_running_log_report(spark, f"{feed}/*", work, max_files_per_trigger=1)
    for i in range(2, 5):
        write_file(spark, feed, i)
    running.run_running_log_report(spark, f"{feed}/*", work, max_files_per_trigger=1)
    assert totals_by_batch(spark, work) == [(2, 101, 1, 100), (3, 151, 1, 100), (4, 171, 1, 100),
                                           (5, 201, 1, 100), (6, 208, 1, 100)]
    final = {r.key: r.hits for r in latest_batch(spark.read.parquet(f"{work}/published")).collect()
             if r.dimension == "response_code"}
    assert final == {"200": 4, "404": 1, "500": 1}


def test_final_comparison_of_the_monitor(spark, scratch):
    feed = os.path.join(scratch, "feed")
    for i in range(5):
        write_file(spark, feed, i)
    monitor = ingest.run_traffic_monitor(spark, f"{feed}/*", os.path.join(scratch, "monitor"),
                                         slide="10 seconds", max_files_per_trigger=1)
    sizes = {r.metric: (r.all_time, r.last_window) for r in monitor.latest(spark, "compare_size_stats").collect()}
    assert sizes == {"lines": (6, 2), "avg": (34, 25), "min": (1, 20), "max": (100, 30)}
    codes = {r.response_code: (r.all_time, r.last_window)
             for r in monitor.latest(spark, "compare_response_codes").collect()}
    assert codes == {200: (4, 1), 404: (1, 0), 500: (1, 1)}
    tops = sorted((r.rank, r.all_time, r.last_window) for r in monitor.latest(spark, "compare_top_endpoints").collect())
    assert tops == [(1, "/a", "/a"), (2, "/b", "/c"), (3, "/c", None)]
    assert monitor.latest(spark, "compare_frequent_ips").count() == 0


def test_window_counts_by_event_time(spark):
    rows = [(1, i + 1, line(*r)) for i, r in enumerate(x for f in FILES for x in f)]
    records = parse_lines(spark.createDataFrame(rows, tables.LINES_SCHEMA))
    stats = window_statistics(records, "event_time").where(F.col("dimension") == "all")
    offset = F.unix_seconds("window_start") - F.lit(int(T0.timestamp()))
    counts = {r.start: r.hits for r in stats.select(offset.alias("start"), "hits").collect()}
    assert counts == {-20: 3, -10: 4, 0: 4, 10: 1, 40: 1, 50: 2, 60: 2, 70: 1}


def test_sample_address_is_frequent_only_above_ten(spark):
    # Made-up two-line sample: one address, two endpoints, codes 200 and 401, size 1234.
    sample = [line(0, "/docs/a", 200, 1234), line(0, "/docs/b", 401, 1234)]
    for copies, frequent in ((5, False), (6, True)):
        rows = [(1, i + 1, v) for i, v in enumerate(sample * copies)]
        stats = statistics.log_statistics(parse_lines(spark.createDataFrame(rows, tables.LINES_SCHEMA)))
        ips = [r.key for r in stats.collect() if r.dimension == "ip_address"]
        assert (ips == ["192.0.2.1"]) is frequent
    total = [r for r in stats.collect() if r.dimension == "all"][0]
    assert (total.size_avg, total.size_min, total.size_max) == (1234, 1234, 1234)
