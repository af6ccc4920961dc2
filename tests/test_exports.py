"""Publishing: one day's statistics replace only that day; typed records split by day feed it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from support import duckdb_over, duckdb_rows, scale_dir, spark_rows

from weblog_analytics.functions.grammar import format_line
from weblog_analytics.plans import analytics, batch_reports, export_jobs
from weblog_analytics.sinks import exports
from weblog_analytics.sources import tables


def test_nightly_report_replaces_one_day(spark, scratch):
    data_dir = scale_dir("sf0.01")
    table = f"{scratch}/published"
    records = f"{scratch}/records"
    batch_reports.parse_access_lines(spark, data_dir, out_dir=records)
    days = [dt.date(2024, 3, 10), dt.date(2024, 3, 11)]
    for d in days:
        export_jobs.nightly_daily_report(spark, data_dir, d, table_dir=table, records_dir=records)
    first = spark_rows(spark.read.parquet(table))
    again = export_jobs.nightly_daily_report(spark, data_dir, days[0], table_dir=table)
    assert spark_rows(spark.read.parquet(table)) == first
    daily = analytics.daily_statistics(spark, data_dir).where(F.col("day").isin(days))
    assert spark_rows(spark.read.parquet(table).select("day", *daily.columns[1:])) == spark_rows(daily)
    assert spark_rows(again) == spark_rows(daily.where(F.col("day") == days[0]))


def test_parse_once_splits_valid_records_by_day(spark, scratch):
    data_dir = scale_dir("sf0.01")
    out = f"{scratch}/records"
    typed = batch_reports.parse_access_lines(spark, data_dir, out_dir=out)
    expected = duckdb_rows(duckdb_over(data_dir), batch_reports.DUCKDB_PARSE_ACCESS_LINES)
    assert spark_rows(typed) == expected
    one_day = spark.read.parquet(f"{out}/status=valid/day=2024-03-10")
    assert one_day.count() == typed.where(F.to_date(F.col("event_time")).isNotNull()).where(
        F.date_from_unix_date((F.unix_seconds("event_time") / 86400).cast("int")) == F.lit(dt.date(2024, 3, 10))
    ).count()


def test_bulk_formats_keep_awkward_values(spark, scratch):
    import pytest

    from weblog_analytics.sinks import exports

    # Made-up records with quotes, commas, line breaks, raw UTF-8, a long query string and nulls.
    rows = [
        (1, 1, '/a?q="x",y', "café 日本", dt.datetime(2024, 3, 4, 5, 6, 7, 123456)),
        (1, 2, "/b\r\nc", None, None),
        (2, 1, "/" + "k=v&" * 500, "", dt.datetime(1970, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "file_id long, line_no int, endpoint string, user_id string, event_time timestamp")
    for fmt in exports.BULK_FORMATS:
        back = exports.export_bulk(df, f"{scratch}/{fmt}", fmt)
        assert sorted(back.collect()) == sorted(df.collect()), fmt
    with pytest.raises(ValueError):
        exports.write_bulk(df, f"{scratch}/x", "xml")


def test_report_from_stored_records_equals_report_from_text(spark, scratch):
    data_dir = scale_dir("sf0.01")
    records = f"{scratch}/records"
    batch_reports.parse_access_lines(spark, data_dir, out_dir=records)
    for pattern in ("*", "*/web-00-1/*"):
        stored = batch_reports.batch_log_report(spark, data_dir, pattern, records_dir=records)
        text = batch_reports.batch_log_report(spark, data_dir, pattern, on_error="drop")
        assert spark_rows(stored) == spark_rows(text)


def test_text_export_sends_compressed_lines(spark):
    """A file's task gets all of its lines, so a line travels in less than a third of its bytes."""
    lines = batch_reports.line_records(spark, scale_dir("sf0.01")).select(format_line().alias("value"))
    sent = exports.dealt_lines(lines, 2).agg(F.sum("size"), F.sum(F.octet_length("lines")), F.count_distinct("file")).first()
    assert sent[1] < sent[0] / 3 and sent[2] == 2


def test_text_export_writes_the_requested_number_of_files(spark, scratch):
    import glob

    for files in (2, 5):
        out = f"{scratch}/text-{files}"
        lines = export_jobs.records_text_export(spark, scale_dir("sf0.001"), files=files, out_dir=out)
        assert len(glob.glob(f"{out}/part-*")) == files
        assert lines.count() == batch_reports.line_records(spark, scale_dir("sf0.001")).count()


def test_nightly_report_replaces_and_empties_days(spark, scratch):
    """One made-up line a day; the second run finds the first day's line gone."""
    line = '1.2.3.4 - - [{:02d}/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 5'
    for name, days in (("first", (4, 5)), ("second", (5,))):
        spark.createDataFrame([(1, d, line.format(d)) for d in days], "file_id long, line_no int, value string").write.parquet(
            f"{scratch}/{name}/access_lines.parquet")
    run = lambda name, day: export_jobs.nightly_daily_report(spark, f"{scratch}/{name}", day, f"{scratch}/table").count()
    assert run("first", "2024-03-06") == 0
    assert run("first", "2024-03-04") == run("first", "2024-03-05") > 0
    assert run("second", "2024-03-04") == 0
    assert spark.read.parquet(f"{scratch}/table").select("day").distinct().count() == 1


def test_batch_jobs_keep_the_rejects_they_meet(spark, scratch):
    data_dir = scale_dir("sf0.001")
    expected = spark_rows(batch_reports.reject_lines(spark, data_dir))
    batch_reports.batch_log_report(spark, data_dir, rejects_dir=f"{scratch}/batch")
    export_jobs.nightly_daily_report(spark, data_dir, table_dir=f"{scratch}/table", rejects_dir=f"{scratch}/nightly")
    assert expected
    for name in ("batch", "nightly"):
        assert spark_rows(spark.read.parquet(f"{scratch}/{name}")) == expected


def test_records_of_no_lines(spark, scratch):
    batch_reports.store_lines(tables.access_lines(spark, scale_dir("sf0.001")).limit(0), f"{scratch}/none")
    assert batch_reports.stored_records(spark, f"{scratch}/none").count() == 0
