"""Export and publish jobs: text lines, the small text report, bulk formats, shards, the nightly table."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.functions.pseudonyms import pseudonyms
from weblog_analytics.functions.timebuckets import utc_day
from weblog_analytics.operators import statistics
from weblog_analytics.operators.clients import ANONYMOUS_USER
from weblog_analytics.operators.text_report import statistics_lines
from weblog_analytics.plans.batch_reports import (
    PARSED_COLUMNS,
    REPORT_COLUMNS,
    batch_log_report,
    line_records,
    store_lines,
    stored_records,
)
from weblog_analytics.sinks import exports
from weblog_analytics.sources import records as rec
from weblog_analytics.sources import tables
from weblog_analytics.workspace import checkpoint_root, run_dir


def records_text_export(spark: SparkSession, data_dir: str, files: int = 2, out_dir: str | None = None) -> DataFrame:
    """Valid records written back as log lines into ``files`` text files, returned as read back."""
    out_dir = out_dir or run_dir(spark, "text-export")
    exports.export_text(line_records(spark, data_dir), out_dir, files)
    return spark.read.text(out_dir)


def statistics_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report as four labelled lines, written as one small JSON-lines file and read back."""
    out_dir = out_dir or run_dir(spark, "statistics-text")
    lines = statistics_lines(batch_log_report(spark, data_dir, on_error="drop"))
    lines.coalesce(1).write.mode("overwrite").json(out_dir)
    return spark.read.schema("section string, line string").json(out_dir)


def records_bulk_export(spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None) -> DataFrame:
    """Parsed records in a bulk-load format (parquet, orc, csv or json), checked after reading back."""
    out_dir = out_dir or run_dir(spark, f"bulk-{fmt}")
    records = line_records(spark, data_dir).select(*PARSED_COLUMNS)
    return exports.export_bulk(records, out_dir, fmt)


def sharded_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed records in one folder per UTC day of event_time (null times in their own folder)."""
    out_dir = out_dir or run_dir(spark, "sharded")
    r = line_records(spark, data_dir).select(
        "file_id", "line_no", utc_day(F.col("event_time")).alias("shard"),
        "ip_address", "endpoint", "response_code", "content_size", "event_time",
    )
    return exports.export_sharded(r, out_dir, "shard")


def anonymized_export(spark: SparkSession, data_dir: str, key: bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """The logs for outside use: log lines under ``out_dir`` and the same rows returned.

    Addresses and user names are replaced by pseudonyms that stay the same as
    long as ``key`` does; without a key, this export gets a random one that is
    kept nowhere. Query strings, identd names, referrers and agents are left
    out. What remains still reads as access-log lines.
    """
    pseudonym = pseudonyms(spark, key or secrets.token_bytes(32))
    user, path = F.col("user_id"), F.substring_index("endpoint", "?", 1)
    rows = line_records(spark, data_dir).select(
        "file_id", "line_no", pseudonym(F.col("ip_address"), "address").alias("ip_address"),
        F.lit(ANONYMOUS_USER).alias("client_identd"),
        F.when(user == ANONYMOUS_USER, user).otherwise(pseudonym(user, "user")).alias("user_id"),
        "date_time", "method", F.when(path == "", F.lit("/")).otherwise(path).alias("endpoint"), "protocol",
        "response_code", "content_size",
    )
    exports.export_text(rows, out_dir or run_dir(spark, "anonymized-text"), files=None)
    return rows


def database_import_report(records: DataFrame) -> DataFrame:
    """The four statistics over imported records; rows loaded twice count twice, null sizes are skipped."""
    return statistics.log_statistics(records.select("ip_address", "endpoint", "response_code", "content_size"))


def access_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``database_import_report`` over the loaded-records table as stored beside the logs."""
    return database_import_report(tables.access_records(spark, data_dir))


def database_import_report_jdbc(spark: SparkSession, url: str, table: str, connections: int = 4,
                                properties: dict | None = None) -> DataFrame:
    """``database_import_report`` reading the records from a database table over JDBC."""
    bounds_query = f"(SELECT MIN(record_id) AS lo, MAX(record_id) AS hi FROM {table}) bounds"
    b = exports.read_jdbc(spark, url, bounds_query, properties=properties).first()
    bounds = (int(b[0]), int(b[1])) if b is not None and b[0] is not None else None
    records = exports.read_jdbc(spark, url, table, "record_id", bounds, connections, properties)
    return database_import_report(records)


def nightly_daily_report(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | str | None = None,
    table_dir: str | None = None,
    rejects_dir: str | None = None,
    records_dir: str | None = None,
) -> DataFrame:
    """Publish one UTC day's statistics into a lasting table partitioned by day.

    Lines of the day are taken from every file; other days' lines are left
    out. Only the day's partition is replaced, so reruns and late files
    rewrite that day and leave the others untouched. Without ``day`` the
    latest day with records is processed. Without ``table_dir`` all runs share
    one table beside the session's checkpoints. Given ``records_dir`` (the output
    of ``parse_access_lines``), only that day's folder of typed records is
    read; otherwise the raw lines are parsed once into such a folder first,
    their rejects quarantined in it (and in ``rejects_dir``, if given).
    """
    if records_dir is None:
        records_dir = run_dir(spark, "nightly-records")
        store_lines(tables.access_lines(spark, data_dir), records_dir, (*REPORT_COLUMNS, "event_time"), rejects_dir)
    dated = stored_records(spark, records_dir).where(F.col("day").isNotNull())
    if day is None:
        day = dated.agg(F.max("day")).first()[0]
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    stats = statistics.log_statistics(dated.where(F.col("day") == F.lit(day)), by=["day"]).select(
        "day", *statistics.STAT_COLUMNS)
    if day is None:
        return stats
    table_dir = table_dir or f"{checkpoint_root(spark)}/published-daily-statistics"
    exports.publish_partition(stats, table_dir, "day", day)
    published = spark.read.schema(stats.schema).parquet(table_dir)
    return published.where(F.col("day") == F.lit(day)).select("day", *statistics.STAT_COLUMNS)


# Independent DuckDB statements of the export jobs, used by tests.
_RECORDS = "WITH " + rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines")

DUCKDB_RECORDS_TEXT_EXPORT = _RECORDS + """
SELECT ip_address || ' ' || client_identd || ' ' || user_id || ' [' || date_time || '] "' || method || ' '
       || endpoint || ' ' || protocol || '" ' || lpad(CAST(response_code AS VARCHAR), 3, '0') || ' '
       || CAST(content_size AS VARCHAR) AS value
FROM records
"""

DUCKDB_SHARDED_EXPORT = _RECORDS + """
SELECT file_id, line_no, CAST(timezone('UTC', event_time) AS DATE) AS shard, ip_address, endpoint,
       response_code, content_size, event_time
FROM records
"""

DUCKDB_DATABASE_IMPORT_REPORT = (
    "WITH records AS (SELECT * FROM access_records),"
    + statistics.DUCKDB_LOG_STATISTICS.replace("{by}", "").replace("{group_all}", "")
    + "SELECT * FROM statistics"
)

DUCKDB_STATISTICS_TEXT_EXPORT = (
    _RECORDS + ","
    + statistics.DUCKDB_LOG_STATISTICS.replace("{by}", "").replace("{group_all}", "")
    + """
SELECT 'content_size' AS section,
       'Content Size Avg: ' || coalesce(CAST(size_avg AS VARCHAR), '-') || ', Min: '
       || coalesce(CAST(size_min AS VARCHAR), '-') || ', Max: ' || coalesce(CAST(size_max AS VARCHAR), '-') AS line
FROM statistics WHERE dimension = 'all'
UNION ALL
SELECT 'response_codes', 'Response code counts: [' || coalesce(string_agg('(' || key || ',' || hits || ')', ', '
       ORDER BY rank), '') || ']' FROM statistics WHERE dimension = 'response_code'
UNION ALL
SELECT 'frequent_ips', 'IPAddresses > 10 times: [' || coalesce(string_agg(key, ', ' ORDER BY rank), '') || ']'
FROM statistics WHERE dimension = 'ip_address'
UNION ALL
SELECT 'top_endpoints', 'Top Endpoints: [' || coalesce(string_agg('(' || key || ',' || hits || ')', ', '
       ORDER BY rank), '') || ']' FROM statistics WHERE dimension = 'endpoint'
"""
)

DUCKDB_NIGHTLY_DAILY_REPORT = (
    _RECORDS
    + ", dated AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, * FROM records"
    " WHERE event_time IS NOT NULL),"
    " chosen AS (SELECT * FROM dated WHERE day = (SELECT max(day) FROM dated)),"
    + statistics.DUCKDB_LOG_STATISTICS.replace("FROM records", "FROM chosen").replace("{by}", "day,")
    .replace("{group_all}", "GROUP BY day")
    + "SELECT * FROM statistics"
)
