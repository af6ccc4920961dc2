"""Plan shapes that matter at scale: parsing stays in the JVM and reports scan their input once."""

from __future__ import annotations

import os
import re

from support import scale_dir

from weblog_analytics.operators import clients, models
from weblog_analytics.plans import analytics, batch_reports, sql_reports
from weblog_analytics.sources import records as rec
from weblog_analytics.sources import tables
from weblog_analytics.sources.text import placed_lines, split_offsets
from weblog_analytics.streaming import ingest


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_parse_has_no_python_and_one_regex_pass(spark):
    df = rec.parse_lines(tables.access_lines(spark, scale_dir("sf0.001")))
    plan = final_plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("regexp_replace") == 1


def test_report_scans_lines_once_and_limits_groups(spark):
    for job in (lambda s, d: batch_reports.batch_log_report(s, d, on_error="drop"), sql_reports.sql_log_report,
                analytics.daily_statistics):
        plan = final_plan(job(spark, scale_dir("sf0.001")))
        assert plan.count("FileScan parquet") == 1
        assert "WindowGroupLimit" in plan


def test_visits_scan_once(spark):
    assert final_plan(analytics.endpoint_transitions(spark, scale_dir("sf0.001"))).count("FileScan parquet") == 1
    # The lines are read when the per-page table is made; what follows uses that table alone.
    assert "FileScan" not in final_plan(analytics.client_sessions(spark, scale_dir("sf0.001")))


def test_client_values_are_gathered_without_other_aggregates(spark):
    """Different endpoints and minutes are as many as the requests, so a task holds nothing beside them."""
    lines = rec.parse_lines(tables.access_lines(spark, scale_dir("sf0.001")), keep=["value"])
    plan = final_plan(models.client_profiles(lines))
    assert "Expand" not in plan and "functions=[]" in plan


def test_tasks_for_client_values_grow_with_the_requests(spark, monkeypatch):
    """A task holds the different values of a fixed number of requests, those of a busy address included."""
    # Made up for the test: one address with most of the requests, each in a minute of its own.
    rows = [("10.0.0.1", f"/{i % 3}", i) for i in range(900)] + [(f"10.0.1.{i % 50}", f"/{i}", i % 4) for i in range(100)]
    records = spark.createDataFrame(rows, "ip_address string, endpoint string, minute int").selectExpr(
        "*", "timestamp_seconds(minute * 60) AS event_time", "'GET' AS method", "200 AS response_code",
        "1L AS content_size", "'-' AS user_id")
    monkeypatch.setattr(clients, "REQUESTS_PER_TASK", 10, raising=False)
    profiles = clients.client_features(records)
    found = {r.ip_address: (r.requests, r.endpoints, r.active_minutes) for r in profiles.collect()}
    assert found == {"10.0.0.1": (900, 3, 900), **{f"10.0.1.{i}": (2, 2, 2) for i in range(50)}}
    plan = final_plan(profiles)
    assert re.search(r"hashpartitioning\(ip_address#\d+, part#\d+, 100\)", plan)
    assert re.search(r"hashpartitioning\(ip_address#\d+, value#\d+, 100\)", plan)


def test_column_pruning_reaches_the_scan(spark):
    plan = final_plan(analytics.server_daily_traffic(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<file_id:bigint,server:string>" in plan


def test_batch_jobs_stay_in_the_jvm(spark):
    jobs = [sql_reports.sql_log_report, analytics.daily_statistics, analytics.hourly_traffic,
            analytics.client_features, analytics.client_sessions, analytics.endpoint_transitions,
            analytics.file_audit, analytics.redelivered_files, analytics.size_percentiles,
            analytics.traffic_spikes, analytics.error_bursts, analytics.event_time_window_stats,
            analytics.method_protocol_cube, analytics.endpoint_prefix_rollup]
    for job in jobs:
        plan = final_plan(job(spark, scale_dir("sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan, job.__name__


def test_landed_lines_are_numbered_where_they_were_read(spark, scratch):
    """A few counted splits and files are taken to the lines, so the lines aren't shuffled."""
    for file_id in (1, 2):
        os.makedirs(os.path.join(scratch, f"file_id={file_id}"))
        with open(os.path.join(scratch, f"file_id={file_id}", "part.txt"), "w") as f:
            f.writelines(f"line {i}\n" for i in range(100 * file_id))
    registry = spark.sql("SELECT * FROM VALUES (1L, 'a', now()), (2L, 'b', now()) AS t(file_id, path, modified_at)")
    landed = placed_lines(spark.read.text(scratch, lineSep="\n")).persist()
    offsets = split_offsets(landed).persist()
    try:
        assert offsets.count() == 2
        lines = ingest.registered_lines(landed, registry, offsets)
        assert {(r.path, r.line_no, r.value) for r in lines.collect()} == {
            (path, i + 1, f"line {i}") for path, count in (("a", 100), ("b", 200)) for i in range(count)}
        plan = final_plan(lines)
        assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    finally:
        offsets.unpersist()
        landed.unpersist()


def test_ingested_lines_are_kept_parsed_without_their_text(spark, scratch, monkeypatch):
    """Only a line that doesn't parse is written as text."""
    os.makedirs(os.path.join(scratch, "landing", "file_id=1"))
    with open(os.path.join(scratch, "landing", "file_id=1", "part.txt"), "w") as f:  # made-up lines
        f.write('192.0.2.1 - - [10/Mar/2024:12:00:05 +0000] "GET /a HTTP/1.1" 200 5\nbroken\n')
    registry = spark.sql("SELECT 1L AS file_id, 'a' AS path, now() AS modified_at")
    seen = []

    def look(batch, batch_id):
        seen.extend((r.line_no, r.content_size, r.value) for r in batch.collect())

    monkeypatch.setattr(ingest, "_split_valid", lambda *_: look)
    ingest.run_directory_ingest(spark, os.path.join(scratch, "landing"), registry, os.path.join(scratch, "work"))
    assert sorted(seen) == [(1, 5, None), (2, None, "broken")]
