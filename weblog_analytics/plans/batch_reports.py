"""Batch jobs over the collected log files: parse, quarantine and report.

Every job takes the Spark session and the folder holding the log tables and
returns a DataFrame. Jobs that publish (typed tables, quarantines) write with
Spark from the executors and return what they wrote, read back.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import utc_day
from weblog_analytics.operators import counts, statistics
from weblog_analytics.sources import records as rec
from weblog_analytics.sources import tables
from weblog_analytics.workspace import run_dir

PARSED_COLUMNS = ("file_id", "line_no", *rec.RECORD_COLUMNS)
REPORT_COLUMNS = ("ip_address", "endpoint", "response_code", "content_size")
STORED_SCHEMA = (
    "file_id long, line_no int, ip_address string, client_identd string, user_id string, date_time string, method string, "
    "endpoint string, protocol string, response_code int, content_size long, event_time timestamp, "
    "reason string, value string, status string, day date"
)


def line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of ``access_lines`` as typed records keyed by (file_id, line_no)."""
    return rec.parse_lines(tables.access_lines(spark, data_dir))


def glob_regex(pattern: str) -> str:
    """A path pattern with ``*`` (any run of characters) and ``?`` (one character) as a full-match regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + "$"


def only_matching_files(spark: SparkSession, data_dir: str, df: DataFrame, pattern: str = "*") -> DataFrame:
    """Rows of ``df`` (keyed by file_id) from files whose path matches ``pattern``.

    A semi join on file_id: the filtered file list is broadcast only when
    Spark's size estimate (and, with AQE, the measured size) is under the
    broadcast threshold, and sort-merged otherwise. The default pattern
    matches every file, so no join is needed.
    """
    if pattern == "*":
        return df
    files = tables.log_files(spark, data_dir).where(F.col("path").rlike(glob_regex(pattern)))
    return df.join(files.select("file_id"), "file_id", "left_semi")


def lines_of_matching_files(spark: SparkSession, data_dir: str, pattern: str = "*") -> DataFrame:
    """Lines of the files whose path matches ``pattern``."""
    return only_matching_files(spark, data_dir, tables.access_lines(spark, data_dir), pattern)


def write_rejects(lines: DataFrame, out_dir: str) -> None:
    """Quarantine: invalid lines with their reason, as a parquet table."""
    rec.reject_lines(lines).write.mode("overwrite").parquet(out_dir)


def store_lines(lines: DataFrame, out_dir: str, columns: Sequence[str] = PARSED_COLUMNS, rejects_dir: str | None = None,
                by_day: bool = True) -> None:
    """Parse every line once and store it under ``status=valid`` or ``status=rejected`` of ``out_dir``.

    Valid records keep ``columns`` and, unless ``by_day`` is off, are further split
    by the UTC day of their time (``day=``). With ``rejects_dir`` the rejects are also copied there as a
    table of their own.
    """
    place = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("file_id", "line_no") if c not in columns]
    classified = rec.classify_lines(lines, keep=["file_id", "line_no", "value"]).select(
        *place,
        *columns,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        *([utc_day(F.col("event_time")).alias("day")] if by_day else []),
    )
    classified.write.mode("overwrite").partitionBy("status", *(["day"] if by_day else [])).parquet(out_dir)
    if rejects_dir:
        rejected = _stored(lines.sparkSession, out_dir, "rejected")
        rejected.select("file_id", "line_no", "reason", "value").write.mode("overwrite").parquet(rejects_dir)


def _stored(spark: SparkSession, records_dir: str, status: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(records_dir).where(F.col("status") == status)


def stored_records(spark: SparkSession, records_dir: str) -> DataFrame:
    """The valid records that ``store_lines`` wrote, with their ``day``; none if it met no valid line."""
    return _stored(spark, records_dir, "valid").select(*PARSED_COLUMNS, "day")


def batch_log_report(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "*",
    on_error: str = "quarantine",
    rejects_dir: str | None = None,
    threshold: int = statistics.THRESHOLD,
    ip_cap: int = statistics.IP_CAP,
    code_cap: int = statistics.CODE_CAP,
    top_k: int = statistics.TOP_K,
    records_dir: str | None = None,
) -> DataFrame:
    """The four statistics over every file whose path matches ``pattern``.

    ``on_error='fail'`` stops at the first invalid line; ``'quarantine'``
    parses every line once into a folder under the checkpoint root, keeps the
    invalid ones there (and in ``rejects_dir``, if given) with file_id, line_no
    and reason, and reports on the rest.
    Given ``records_dir`` (the typed table ``parse_access_lines`` wrote, whose
    quarantine is already beside it), the text is not read again: only the
    four needed columns of the stored records are.
    """
    if records_dir is not None:
        records = only_matching_files(spark, data_dir, stored_records(spark, records_dir), pattern)
        return statistics.log_statistics(records, (), threshold, ip_cap, code_cap, top_k)
    lines = lines_of_matching_files(spark, data_dir, pattern)
    if on_error == "quarantine":
        parsed_dir = run_dir(spark, "batch-records")
        store_lines(lines, parsed_dir, REPORT_COLUMNS, rejects_dir, by_day=False)
        records = stored_records(spark, parsed_dir)
    elif on_error in ("fail", "drop"):
        records = rec.parse_lines(lines, on_error=on_error)
    else:
        raise ValueError("on_error must be 'quarantine', 'drop' or 'fail'")
    return statistics.log_statistics(records, (), threshold, ip_cap, code_cap, top_k)


def parse_access_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rejects_dir: str | None = None
) -> DataFrame:
    """Store the typed records as parquet, and the invalid lines as a quarantine, for repeated analysis.

    Both come from one pass over the lines (see ``store_lines``), and a later
    job on one day reads one folder.
    """
    out_dir = out_dir or run_dir(spark, "records")
    store_lines(tables.access_lines(spark, data_dir), out_dir, rejects_dir=rejects_dir)
    return stored_records(spark, out_dir).select(*PARSED_COLUMNS)


def reject_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every line that fails the grammar, with its reason, to a quarantine table."""
    out_dir = out_dir or run_dir(spark, "quarantine")
    write_rejects(tables.access_lines(spark, data_dir), out_dir)
    return spark.read.parquet(out_dir)


def ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.ip_counts(line_records(spark, data_dir))


def endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.endpoint_counts(line_records(spark, data_dir))


def frequent_ips(spark: SparkSession, data_dir: str, threshold: int = statistics.THRESHOLD) -> DataFrame:
    return counts.frequent_ips(line_records(spark, data_dir), threshold)


def top_endpoints(spark: SparkSession, data_dir: str, k: int = statistics.TOP_K) -> DataFrame:
    return counts.top_endpoints(line_records(spark, data_dir), k)


def bottom_endpoints(spark: SparkSession, data_dir: str, k: int = statistics.TOP_K) -> DataFrame:
    return counts.bottom_endpoints(line_records(spark, data_dir), k)


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of requests (valid lines), as one row."""
    return line_records(spark, data_dir).agg(F.count(F.lit(1)).alias("lines"))


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and the sum, minimum, maximum and truncated average of response sizes, as one row."""
    return statistics.size_totals(line_records(spark, data_dir))


def response_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per response code."""
    return counts.counts_by(line_records(spark, data_dir), "response_code")


# Independent DuckDB statement of the report over all lines, for tests.
DUCKDB_BATCH_LOG_REPORT = (
    "WITH " + rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines") + ","
    + statistics.DUCKDB_LOG_STATISTICS.replace("{by}", "").replace("{group_all}", "")
    + "SELECT * FROM statistics"
)

_RECORDS = "WITH " + rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines")

DUCKDB_PARSE_ACCESS_LINES = _RECORDS + """
SELECT file_id, line_no, ip_address, client_identd, user_id, date_time, method, endpoint, protocol,
       response_code, content_size, event_time
FROM records
"""

DUCKDB_REJECT_LINES = r"""
SELECT file_id, line_no,
  CASE WHEN regexp_matches(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)')
       THEN 'size_overflow' ELSE 'no_match' END AS reason,
  value
FROM access_lines
WHERE NOT regexp_matches(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)')
   OR TRY_CAST(regexp_extract(value,
        '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)', 9) AS BIGINT) IS NULL
"""

DUCKDB_IP_COUNTS = _RECORDS + "SELECT ip_address, count(*) AS hits FROM records GROUP BY 1"
DUCKDB_ENDPOINT_COUNTS = _RECORDS + "SELECT endpoint, count(*) AS hits FROM records GROUP BY 1"
DUCKDB_FREQUENT_IPS = _RECORDS + """
SELECT ip_address, count(*) AS hits,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ip_address) AS INTEGER) AS rank
FROM records GROUP BY 1 HAVING count(*) > 10
"""
DUCKDB_TOP_ENDPOINTS = _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, endpoint) AS INTEGER) AS rank, endpoint, count(*) AS hits
FROM records GROUP BY endpoint ORDER BY rank LIMIT 10
"""
DUCKDB_BOTTOM_ENDPOINTS = _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY count(*), endpoint) AS INTEGER) AS rank, endpoint, count(*) AS hits
FROM records GROUP BY endpoint ORDER BY rank LIMIT 10
"""

DUCKDB_LINE_COUNT = _RECORDS + "SELECT count(*) AS lines FROM records"
DUCKDB_CONTENT_SIZE_STATS = _RECORDS + """
SELECT count(*) AS hits, CAST(sum(content_size) AS BIGINT) AS size_sum, min(content_size) AS size_min,
       max(content_size) AS size_max, CAST(sum(content_size) // count(*) AS BIGINT) AS size_avg
FROM records
"""
DUCKDB_RESPONSE_CODE_COUNTS = _RECORDS + "SELECT response_code, count(*) AS hits FROM records GROUP BY 1"
