"""The report answered through Spark SQL over a table named ``logs``.

The parsed records are registered as the temporary view ``logs`` (nine
fields plus event_time); the statistics are one SQL statement over it. The
statement aggregates with grouping sets, so ``logs`` is scanned once, and
ranks with a window whose ``rank <= cap`` bound Spark turns into a group
limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblog_analytics.plans.batch_reports import line_records
from weblog_analytics.sources import records as rec
from weblog_analytics.sources.records import RECORD_COLUMNS

LOGS_VIEW = "logs"

LOG_STATISTICS_SQL = """
WITH keyed AS (
  SELECT
    CASE WHEN grouping(response_code) = 0 THEN 'response_code'
         WHEN grouping(ip_address) = 0 THEN 'ip_address'
         WHEN grouping(endpoint) = 0 THEN 'endpoint'
         ELSE 'all' END AS dimension,
    CASE WHEN grouping(response_code) = 0 THEN CAST(response_code AS STRING)
         WHEN grouping(ip_address) = 0 THEN ip_address
         WHEN grouping(endpoint) = 0 THEN endpoint
         ELSE '' END AS key,
    COUNT(*) AS hits, SUM(content_size) AS size_sum, MIN(content_size) AS size_min,
    MAX(content_size) AS size_max, COUNT(content_size) AS size_n
  FROM logs
  GROUP BY GROUPING SETS ((), (response_code), (ip_address), (endpoint))
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY hits DESC, key) AS rank
  FROM keyed
  WHERE dimension <> 'ip_address' OR hits > :threshold
),
capped AS (
  SELECT * FROM ranked
  WHERE rank <= GREATEST(:code_cap, :ip_cap, :top_k, 1)
    AND (dimension = 'all'
         OR (dimension = 'response_code' AND rank <= :code_cap)
         OR (dimension = 'ip_address' AND rank <= :ip_cap)
         OR (dimension = 'endpoint' AND rank <= :top_k))
),
with_total AS (
  SELECT dimension, key, hits, size_sum, size_min, size_max, size_n, rank FROM capped
  UNION ALL
  SELECT 'all', '', CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
         CAST(0 AS BIGINT), 1
)
SELECT dimension, key, MAX(hits) AS hits, MAX(size_sum) AS size_sum, MAX(size_min) AS size_min,
       MAX(size_max) AS size_max,
       CASE WHEN MAX(size_n) > 0 THEN MAX(size_sum) DIV MAX(size_n) END AS size_avg,
       CAST(MAX(rank) AS INT) AS rank
FROM with_total
GROUP BY dimension, key
"""


def register_logs(records: DataFrame, name: str = LOGS_VIEW) -> None:
    """Expose parsed records (the nine fields and event_time) as a SQL table."""
    records.select(*RECORD_COLUMNS).createOrReplaceTempView(name)


def sql_log_report(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 10,
    ip_cap: int = 100,
    code_cap: int = 1000,
    top_k: int = 10,
) -> DataFrame:
    """The four statistics over all valid lines, answered by SQL over the ``logs`` table."""
    register_logs(line_records(spark, data_dir))
    args = {"threshold": threshold, "ip_cap": ip_cap, "code_cap": code_cap, "top_k": top_k}
    return spark.sql(LOG_STATISTICS_SQL, args=args)


# The four statistics as four separate SQL statements over ``logs``. Lists
# are cut to their cap with ORDER BY ... LIMIT (a distributed top-k) before
# they are numbered, so numbering sees at most the cap.
CONTENT_SIZE_STATS_SQL = """
SELECT COUNT(*) AS hits, SUM(content_size) AS size_sum, MIN(content_size) AS size_min,
       MAX(content_size) AS size_max,
       CASE WHEN COUNT(content_size) > 0 THEN SUM(content_size) DIV COUNT(content_size) END AS size_avg
FROM logs
"""

RESPONSE_CODE_COUNTS_SQL = """
SELECT response_code, hits, CAST(ROW_NUMBER() OVER (ORDER BY hits DESC, CAST(response_code AS STRING)) AS INT) AS rank
FROM (SELECT response_code, COUNT(*) AS hits FROM logs GROUP BY response_code
      ORDER BY hits DESC, CAST(response_code AS STRING) LIMIT :code_cap)
"""

FREQUENT_IPS_SQL = """
SELECT ip_address, hits, CAST(ROW_NUMBER() OVER (ORDER BY hits DESC, ip_address) AS INT) AS rank
FROM (SELECT ip_address, COUNT(*) AS hits FROM logs GROUP BY ip_address HAVING COUNT(*) > :threshold
      ORDER BY hits DESC, ip_address LIMIT :ip_cap)
"""

TOP_ENDPOINTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY hits DESC, endpoint) AS INT) AS rank, endpoint, hits
FROM (SELECT endpoint, COUNT(*) AS hits FROM logs GROUP BY endpoint ORDER BY hits DESC, endpoint LIMIT :top_k)
"""


def _sql(spark: SparkSession, data_dir: str, text: str, **args) -> DataFrame:
    register_logs(line_records(spark, data_dir))
    return spark.sql(text, args=args) if args else spark.sql(text)


def sql_content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql(spark, data_dir, CONTENT_SIZE_STATS_SQL)


def sql_response_code_counts(spark: SparkSession, data_dir: str, code_cap: int = 1000) -> DataFrame:
    return _sql(spark, data_dir, RESPONSE_CODE_COUNTS_SQL, code_cap=code_cap)


def sql_frequent_ips(spark: SparkSession, data_dir: str, threshold: int = 10, ip_cap: int = 100) -> DataFrame:
    return _sql(spark, data_dir, FREQUENT_IPS_SQL, threshold=threshold, ip_cap=ip_cap)


def sql_top_endpoints(spark: SparkSession, data_dir: str, top_k: int = 10) -> DataFrame:
    return _sql(spark, data_dir, TOP_ENDPOINTS_SQL, top_k=top_k)


# Independent DuckDB statements of the four separate SQL answers, for tests.
_RECORDS = "WITH " + rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines")
DUCKDB_SQL_CONTENT_SIZE_STATS = _RECORDS + """
SELECT count(*) AS hits, CAST(sum(content_size) AS BIGINT) AS size_sum, min(content_size) AS size_min,
       max(content_size) AS size_max, CAST(sum(content_size) // count(*) AS BIGINT) AS size_avg FROM records
"""
DUCKDB_SQL_RESPONSE_CODE_COUNTS = _RECORDS + """
SELECT response_code, count(*) AS hits,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(response_code AS VARCHAR)) AS INTEGER) AS rank
FROM records GROUP BY response_code
"""
DUCKDB_SQL_FREQUENT_IPS = _RECORDS + """
SELECT * FROM (SELECT ip_address, count(*) AS hits,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ip_address) AS INTEGER) AS rank
FROM records GROUP BY ip_address HAVING count(*) > 10) WHERE rank <= 100
"""
DUCKDB_SQL_TOP_ENDPOINTS = _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, endpoint) AS INTEGER) AS rank, endpoint, count(*) AS hits
FROM records GROUP BY endpoint ORDER BY rank LIMIT 10
"""
