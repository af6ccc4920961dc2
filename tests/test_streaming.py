"""Streaming jobs: results do not depend on how the feed is split into batches or on restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from support import diff, duckdb_over, duckdb_rows, scale_dir, spark_rows

from weblog_analytics import follow
from weblog_analytics.plans import batch_reports, feed_reports
from weblog_analytics.sources import tables
from weblog_analytics.streaming import ingest, running
from weblog_analytics.streaming.feed import feed_records, latest_batch


def split_feed(spark, data_dir, folder, parts, first=None):
    """Write the feed, in delivery order, as ``parts`` files (only the first ``first`` of them if given)."""
    feed = tables.feed_lines(spark, data_dir).toPandas()
    size = -(-len(feed) // parts)
    chunks = [feed.iloc[i * size:(i + 1) * size] for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks[:first] if first else chunks):
        spark.createDataFrame(chunk, tables.FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return f"{folder}/*"


def test_running_report_survives_restart_and_batching(spark, scratch):
    data_dir = scale_dir("sf0.001")
    feed_dir = os.path.join(scratch, "feed")
    pattern = split_feed(spark, data_dir, feed_dir, 5, first=2)
    work = os.path.join(scratch, "work")
    running.run_running_log_report(spark, pattern, work, max_files_per_trigger=1)
    split_feed(spark, data_dir, os.path.join(scratch, "feed-rest"), 5)
    for i in range(2, 5):
        os.rename(os.path.join(scratch, "feed-rest", f"part-{i:03d}"), os.path.join(feed_dir, f"part-{i:03d}"))
    running.run_running_log_report(spark, pattern, work, max_files_per_trigger=1)
    published = spark.read.parquet(f"{work}/published")
    assert published.select("batch_id").distinct().count() == 5
    got = spark_rows(latest_batch(published))
    expected = duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_RUNNING_LOG_REPORT)
    assert got == expected, diff(got, expected)


def test_bottom_endpoints_independent_of_batches(spark, scratch):
    data_dir = scale_dir("sf0.001")
    pattern = split_feed(spark, data_dir, os.path.join(scratch, "feed"), 4)
    work = os.path.join(scratch, "work")
    running.run_running_bottom_endpoints(spark, pattern, work, max_files_per_trigger=1)
    got = spark_rows(latest_batch(spark.read.parquet(f"{work}/published")))
    expected = duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_RUNNING_BOTTOM_ENDPOINTS)
    assert got == expected, diff(got, expected)


def test_window_report_over_many_batches(spark, scratch):
    data_dir = scale_dir("sf0.001")
    pattern = split_feed(spark, data_dir, os.path.join(scratch, "feed"), 6)
    report = ingest.run_window_log_report(spark, pattern, os.path.join(scratch, "work"), max_files_per_trigger=1)
    assert spark.read.parquet(f"{report.root}/published").count() > 0
    got = spark_rows(report.result(spark))
    expected = duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_WINDOW_LOG_REPORT)
    assert got == expected, diff(got, expected)


def test_monitor_over_many_batches_with_restart(spark, scratch):
    data_dir = scale_dir("sf0.001")
    feed_dir = os.path.join(scratch, "feed")
    pattern = split_feed(spark, data_dir, feed_dir, 4, first=2)
    work = os.path.join(scratch, "work")
    ingest.run_traffic_monitor(spark, pattern, work, max_files_per_trigger=1)
    split_feed(spark, data_dir, os.path.join(scratch, "feed-rest"), 4)
    for i in range(2, 4):
        os.rename(os.path.join(scratch, "feed-rest", f"part-{i:03d}"), os.path.join(feed_dir, f"part-{i:03d}"))
    monitor = ingest.run_traffic_monitor(spark, pattern, work, max_files_per_trigger=1)
    con = duckdb_over(data_dir)
    got = spark_rows(monitor.latest(spark))
    expected = duckdb_rows(con, feed_reports.DUCKDB_TRAFFIC_MONITOR)
    assert got == expected, diff(got, expected)
    for name in ("compare_size_stats", "compare_response_codes", "compare_frequent_ips", "compare_top_endpoints"):
        got = spark_rows(monitor.latest(spark, name))
        expected = duckdb_rows(con, getattr(feed_reports, f"DUCKDB_{name.upper()}"))
        assert got == expected, name + "\n" + diff(got, expected)


def test_feed_to_table_writes_each_message_once(spark, scratch):
    data_dir = scale_dir("sf0.001")
    pattern = split_feed(spark, data_dir, os.path.join(scratch, "feed"), 3)
    work = os.path.join(scratch, "work")
    ingest.run_feed_to_table(spark, pattern, work, max_files_per_trigger=1)
    table = spark.read.parquet(f"{work}/table").drop("batch_id")
    got = spark_rows(table)
    expected = duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_FEED_TO_TABLE)
    assert got == expected, diff(got, expected)
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    unique = tables.feed_lines(spark, data_dir).select("seq").distinct().count()
    assert table.count() + quarantined == unique


def test_monitor_replayed_batch_changes_nothing(spark, scratch):
    from weblog_analytics.plans.feed_reports import feed_records
    from weblog_analytics.streaming.panes import Monitor

    records = feed_records(spark, scale_dir("sf0.001"))
    first, second = records.randomSplit([0.5, 0.5], seed=3)
    monitor = Monitor(os.path.join(scratch, "monitor"))
    changed = monitor.totals(first.unionByName(second)).join(
        monitor.totals(second).select(F.col("pane").alias("p"), F.col("dimension").alias("d"), F.col("key").alias("k")),
        F.col("pane").eqNullSafe(F.col("p")) & (F.col("dimension") == F.col("d")) & (F.col("key") == F.col("k")), "left_semi")
    monitor.process(monitor.totals(first), 0)
    monitor.process(changed, 1)
    once = spark_rows(monitor.latest(spark))
    monitor.process(changed, 1)
    assert spark_rows(monitor.latest(spark)) == once
    expected = duckdb_rows(duckdb_over(scale_dir("sf0.001")), feed_reports.DUCKDB_TRAFFIC_MONITOR)
    assert once == expected, diff(once, expected)


def test_monitor_snapshot_does_not_grow_with_old_keys(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    feed_dir = os.path.join(scratch, "feed")
    ticks = 3
    for tick in range(ticks):  # made-up requests: 400 new addresses and pages a minute, one address in every minute
        rows = [(tick * 1000 + i, start + dt.timedelta(minutes=tick), "edge",
                 f'{"always" if i % 20 == 0 else f"host-{tick}-{i}"} - - [01/Jan/2024:00:0{tick}:00 +0000] '
                 f'"GET /{tick}/{i} HTTP/1.1" 200 {i}') for i in range(400)]
        spark.createDataFrame(rows, tables.FEED_SCHEMA).coalesce(1).write.parquet(f"{feed_dir}/part-{tick}")
    work = os.path.join(scratch, "work")
    for dedup_delay, name in ((None, "exact"), ("1 hour", "bounded")):
        monitor = ingest.run_traffic_monitor(
            spark, f"{feed_dir}/*", f"{work}/{name}", max_files_per_trigger=1, dedup_delay=dedup_delay)
        folders = [f for f in os.listdir(monitor.root) if f.startswith("snapshot")]
        assert len(folders) == 2
        for folder in folders:
            # The last window (total, code, 381 addresses, 400 pages) and the all-time lists (total, code, one address, ten pages).
            assert spark.read.parquet(f"{monitor.root}/{folder}").count() == 400 + 381 + 2 + 13
        always = monitor.latest(spark).where("key = 'always'")
        assert {(r.scope, r.hits) for r in always.collect()} == {("all_time", 20 * ticks), ("last_window", 20)}


def test_bounded_dedup_state_gives_the_same_table(spark, scratch):
    data_dir = scale_dir("sf0.001")
    pattern = split_feed(spark, data_dir, os.path.join(scratch, "feed"), 3)
    work = os.path.join(scratch, "work")
    ingest.run_feed_to_table(spark, pattern, work, max_files_per_trigger=1, dedup_delay="1 hour")
    got = spark_rows(spark.read.parquet(f"{work}/table").drop("batch_id"))
    expected = duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_FEED_TO_TABLE)
    assert got == expected, diff(got, expected)


def test_running_report_on_a_processing_time_trigger(spark, scratch):
    data_dir = scale_dir("sf0.001")
    pattern = split_feed(spark, data_dir, os.path.join(scratch, "feed"), 2)
    work = os.path.join(scratch, "work")
    query = running.run_running_log_report(spark, pattern, work, refresh_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark_rows(latest_batch(spark.read.parquet(f"{work}/published")))
    expected = duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_RUNNING_LOG_REPORT)
    assert got == expected, diff(got, expected)


def land(spark, data_dir, landing, file_ids):
    """Drop the given log files into a landing folder, one text file under file_id=<id>/ each."""
    lines = tables.access_lines(spark, data_dir).where(F.col("file_id").isin(file_ids))
    (lines.repartition("file_id").sortWithinPartitions("file_id", "line_no").select("file_id", "value")
     .write.mode("append").partitionBy("file_id").text(landing))


def test_directory_ingest_takes_each_file_once_across_a_restart(spark, scratch):
    data_dir = scale_dir("sf0.001")
    registry = tables.log_files(spark, data_dir)
    ids = sorted(r.file_id for r in registry.select("file_id").collect())
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    land(spark, data_dir, landing, ids[: len(ids) // 2])
    ingest.run_directory_ingest(spark, landing, registry, work)
    land(spark, data_dir, landing, ids[len(ids) // 2:])
    ingest.run_directory_ingest(spark, landing, registry, work)
    table = spark.read.parquet(f"{work}/table").drop("batch_id")
    expected = batch_reports.parse_access_lines(spark, data_dir, out_dir=os.path.join(scratch, "typed"))
    got = spark_rows(table.drop("path"))
    assert got == spark_rows(expected), diff(got, spark_rows(expected))
    assert table.groupBy("file_id", "line_no").count().where(F.col("count") > 1).count() == 0


def test_landed_files_with_odd_lines(spark, scratch):
    """Made-up files read in many splits: repeated, empty and broken lines, an empty file and one without a registry entry."""
    def good(size):
        return f'192.0.2.1 - - [10/Mar/2024:12:00:05 +0000] "GET /a HTTP/1.1" 200 {size}'

    files = {1: [good(5), "", good(5), "broken"] * 50, 2: ["broken"] * 3, 3: [], 4: [good(7)]}
    landing = os.path.join(scratch, "landing")
    for file_id, lines in files.items():
        os.makedirs(f"{landing}/file_id={file_id}")
        with open(f"{landing}/file_id={file_id}/part.txt", "w") as f:
            f.writelines(f"{line}\n" for line in lines)
    registry = spark.sql("SELECT id AS file_id, concat('web-', id) AS path, timestamp'2024-03-10 12:00:07' AS modified_at FROM range(1, 4)")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        ingest.run_directory_ingest(spark, landing, registry, f"{scratch}/table")
        report = ingest.run_directory_stream_report(spark, landing, registry, f"{scratch}/report")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    numbered = [(file_id, i, line) for file_id in (1, 2) for i, line in enumerate(files[file_id], 1)]
    typed = spark.read.parquet(f"{scratch}/table/table").select("file_id", "line_no", "path", "content_size").collect()
    assert sorted(map(tuple, typed)) == [(f, i, f"web-{f}", 5) for f, i, line in numbered if line == good(5)]
    for job in ("table", "report"):
        rejects = spark.read.parquet(f"{scratch}/{job}/quarantine").select("file_id", "line_no", "value").collect()
        assert sorted(map(tuple, rejects)) == [row for row in numbered if row[2] != good(5)]
    totals = report.result(spark).where("dimension = 'all'").select("hits", "size_sum").collect()
    assert [tuple(r) for r in totals] == [(100, 500)] * 3


def test_window_report_keeps_records_that_come_late(spark, scratch):
    """The feed arrives in shuffled files, so most windows get records from several batches."""
    data_dir = scale_dir("sf0.001")
    feed = spark.read.parquet(os.path.join(data_dir, "feed_lines.parquet"))
    pattern = os.path.join(scratch, "feed", "*")
    for i in range(3):
        feed.where(f"abs(hash(seq)) % 3 = {i}").coalesce(1).write.parquet(os.path.join(scratch, "feed", f"part-{i:03d}"))
    report = ingest.run_window_log_report(spark, pattern, os.path.join(scratch, "work"), max_files_per_trigger=1)
    assert spark.read.parquet(f"{report.root}/published").select("batch_id").distinct().count() == 3
    got = spark_rows(report.result(spark))
    expected = duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_WINDOW_LOG_REPORT)
    assert got == expected, diff(got, expected)


def test_a_missing_snapshot_stops_the_running_totals(spark, scratch):
    lists = running.TopLists(os.path.join(scratch, "lists"))
    totals = spark.createDataFrame([("all", "", 1, 1, 1, 1, 1)], "dimension string, key string, hits long, "
                                   "size_sum long, size_min long, size_max long, size_n long")
    lists.process(totals, 0)
    lists.process(totals, 1)
    with pytest.raises(AnalysisException):
        lists.process(totals, 5)


def test_running_frequent_addresses_are_all_returned(spark):
    data_dir = scale_dir("sf0.1")
    got = spark_rows(running.running_frequent_ips(spark, data_dir))
    expected = duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_RUNNING_FREQUENT_IPS)
    assert len(expected) > 100 and got == expected, diff(got, expected)


def test_running_frequent_addresses_over_many_batches(spark, scratch):
    data_dir = scale_dir("sf0.01")
    pattern, work = split_feed(spark, data_dir, os.path.join(scratch, "feed"), 4), os.path.join(scratch, "work")
    running.run_running_frequent_ips(spark, pattern, work, max_files_per_trigger=1)
    totals = spark.read.parquet(f"{work}/published").groupBy("ip_address").agg(F.max("hits").alias("hits"))
    expected = duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_RUNNING_FREQUENT_IPS)
    assert spark_rows(totals) == expected


def test_snapshots_hold_the_totals_of_their_batch(spark, scratch):
    data_dir = scale_dir("sf0.001")
    pattern, work = split_feed(spark, data_dir, os.path.join(scratch, "feed"), 3), os.path.join(scratch, "work")
    running.run_stream_snapshots(spark, pattern, work, max_files_per_trigger=1)
    snapshots = spark.read.parquet(f"{work}/snapshots")
    hits = [r.hits for r in snapshots.where("dimension = 'all'").orderBy("batch_id").collect()]
    feed = tables.feed_lines(spark, data_dir).toPandas()
    size = -(-len(feed) // 3)
    so_far = [spark.createDataFrame(feed.iloc[:size * n], tables.FEED_SCHEMA).dropDuplicates(["seq"]) for n in (1, 2, 3)]
    assert hits == [feed_records(df).count() for df in so_far]


def test_lines_behind_the_watermark_are_not_counted(spark, scratch):
    """Made-up requests at minutes 0, 10 and 20, then one more for minute 0, in a feed read file by file."""
    folder, work = os.path.join(scratch, "feed"), os.path.join(scratch, "work")
    for seq, minute in enumerate((0, 10, 20, 0, 30)):
        line = f'192.0.2.1 - - [10/Mar/2024:12:{minute:02d}:05 +0000] "GET / HTTP/1.1" 200 5'
        at = dt.datetime(2024, 3, 10, 13, seq, tzinfo=dt.timezone.utc)
        values = {"seq": seq, "value": line, "received_at": at}
        row = tuple(values.get(f.name) for f in tables.FEED_SCHEMA.fields)
        spark.createDataFrame([row], tables.FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{seq:03d}")
    running.run_watermarked_window_counts(spark, f"{folder}/*", work, max_files_per_trigger=1)
    rows = spark.read.parquet(f"{work}/windows").select(F.minute("window_start").alias("minute"), "requests").collect()
    assert sorted((r.minute, r.requests) for r in rows) == [(0, 1), (10, 1), (20, 1)]


def test_followed_feed_goes_on_where_it_stopped(spark, scratch):
    data_dir, work = scale_dir("sf0.001"), os.path.join(scratch, "work")
    feed_dir = os.path.join(scratch, "feed")
    pattern = split_feed(spark, data_dir, feed_dir, 2, first=1)
    follow.main(["running_log_report", pattern, work])
    split_feed(spark, data_dir, os.path.join(scratch, "rest"), 2)
    os.rename(os.path.join(scratch, "rest", "part-001"), os.path.join(feed_dir, "part-001"))
    follow.main(["running_log_report", pattern, work])
    published = spark.read.parquet(f"{work}/published")
    assert published.select("batch_id").distinct().count() == 2
    assert spark_rows(latest_batch(published)) == duckdb_rows(duckdb_over(data_dir), feed_reports.DUCKDB_RUNNING_LOG_REPORT)


def log_file(folder, name, hosts):
    """Moves a made-up log file into a watched folder."""
    draft = os.path.join(os.path.dirname(folder), name)
    with open(draft, "w") as out:
        out.writelines(f'{host} - - [10/Mar/2024:12:00:05 +0000] "GET /{host} HTTP/1.1" 200 5\n' for host in hosts)
    os.makedirs(folder, exist_ok=True)
    os.rename(draft, os.path.join(folder, name))


def page_of(monitor, spark, section):
    rows = monitor.latest(spark, "page").where(F.col("section") == section).orderBy("position").collect()
    return [(r.all_time, r.last_window) for r in rows]


def test_folder_monitor_goes_on_over_restarts_and_without_new_files(spark, scratch):
    folder, work = os.path.join(scratch, "logs"), os.path.join(scratch, "work")
    log_file(folder, "a.log", ["x"] * 12 + ["y"])
    follow.main(["folder_monitor", folder, work, "--window", "2 seconds", "--slide", "1 second"])
    log_file(folder, "b.log", ["y"] * 3)
    monitor = ingest.run_folder_monitor(spark, folder, work, "2 seconds", "1 second", refresh_seconds=1)
    query = spark.streams.active[0]
    try:
        deadline = dt.datetime.now() + dt.timedelta(seconds=90)
        while page_of(monitor, spark, "lines") != [("16", "0")] and dt.datetime.now() < deadline:
            query.awaitTermination(1)
        assert query.exception() is None
    finally:
        query.stop()
    assert page_of(monitor, spark, "lines") == [("16", "0")]
    assert page_of(monitor, spark, "sizes") == [("5", None)] * 3
    assert page_of(monitor, spark, "response_codes") == [("16", "0")]
    assert page_of(monitor, spark, "frequent_ips") == [("x", None)]
    assert page_of(monitor, spark, "top_endpoints") == [("/x", None), ("/y", None)]
    ticks = len(os.listdir(f"{monitor.root}/published"))
    assert ticks <= monitor.PUBLISHED_TICKS


def test_page_of_an_empty_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "logs"))
    monitor = ingest.run_folder_monitor(spark, os.path.join(scratch, "logs"), os.path.join(scratch, "work"))
    rows = monitor.latest(spark, "page").collect()
    assert {(r.section, r.label, r.all_time, r.last_window) for r in rows} == {
        ("lines", "lines", "0", "0"), ("sizes", "avg", None, None), ("sizes", "min", None, None), ("sizes", "max", None, None)}


def test_a_tick_updates_the_state_once(spark, scratch, monkeypatch):
    """What a tick publishes all comes from one update of the totals."""
    queries, run = [], ingest.fd.run
    monkeypatch.setattr(ingest.fd, "run", lambda *given: queries.append(run(*given)))
    log_file(os.path.join(scratch, "logs"), "a.log", ["x"] * 12 + ["y"])
    monitor = ingest.run_folder_monitor(spark, os.path.join(scratch, "logs"), os.path.join(scratch, "work"))
    assert page_of(monitor, spark, "frequent_ips") == [("x", "x")]
    # The total, a code, two addresses and two pages, each over all time and in one pane.
    [state] = queries[0].recentProgress[0]["stateOperators"]
    assert state["numRowsUpdated"] == 6 * 2
