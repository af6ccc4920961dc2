"""The four statistics per sliding window of the requests' own time, whole or one statistic at a time.

Windows default to 30 seconds sliding by 10 seconds and follow event_time,
so a replay of old logs lands in the windows of its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.operators import statistics, windows
from weblog_analytics.plans.batch_reports import line_records
from weblog_analytics.plans.sql_reports import register_logs
from weblog_analytics.sources import records as rec

LENGTH = "30 seconds"
SLIDE = "10 seconds"


def window_statistics(spark: SparkSession, data_dir: str, length: str = LENGTH, slide: str = SLIDE) -> DataFrame:
    return windows.window_statistics(line_records(spark, data_dir), "event_time", length, slide)


def _dimension(spark, data_dir, length, slide, dimension) -> DataFrame:
    return window_statistics(spark, data_dir, length, slide).where(F.col("dimension") == dimension)


def window_content_size_stats(spark: SparkSession, data_dir: str, length: str = LENGTH,
                              slide: str = SLIDE) -> DataFrame:
    """Requests and response sizes per window."""
    return _dimension(spark, data_dir, length, slide, "all").select(
        "window_start", "window_end", "hits", "size_sum", "size_min", "size_max", "size_avg")


def window_response_code_counts(spark: SparkSession, data_dir: str, length: str = LENGTH,
                                slide: str = SLIDE) -> DataFrame:
    """Requests per response code per window."""
    return _dimension(spark, data_dir, length, slide, "response_code").select(
        "window_start", "window_end", F.col("key").cast("int").alias("response_code"), "hits")


def window_frequent_ips(spark: SparkSession, data_dir: str, length: str = LENGTH, slide: str = SLIDE) -> DataFrame:
    """All addresses with more than 10 requests within a window."""
    return windows.window_frequent_ips(line_records(spark, data_dir), "event_time", length, slide)


def window_top_endpoints(spark: SparkSession, data_dir: str, length: str = LENGTH, slide: str = SLIDE) -> DataFrame:
    """The 10 most requested endpoints of each window."""
    return _dimension(spark, data_dir, length, slide, "endpoint").select(
        "window_start", "window_end", "rank", F.col("key").alias("endpoint"), "hits")


WINDOW_STATISTICS_SQL = """
WITH windowed AS (
  SELECT w.start AS window_start, w.end AS window_end, response_code, ip_address, endpoint, content_size
  FROM (SELECT window(event_time, '{length}', '{slide}') AS w, * FROM logs WHERE event_time IS NOT NULL)
),
keyed AS (
  SELECT window_start, window_end,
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
  FROM windowed
  GROUP BY GROUPING SETS ((window_start, window_end), (window_start, window_end, response_code),
                          (window_start, window_end, ip_address), (window_start, window_end, endpoint))
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY window_start, dimension ORDER BY hits DESC, key) AS rank
  FROM keyed WHERE dimension <> 'ip_address' OR hits > 10
)
SELECT window_start, window_end, dimension, key, hits, size_sum, size_min, size_max,
       CASE WHEN size_n > 0 THEN size_sum DIV size_n END AS size_avg, CAST(rank AS INT) AS rank
FROM ranked
WHERE rank <= 1000
  AND (dimension = 'all' OR (dimension = 'response_code' AND rank <= 1000)
       OR (dimension = 'ip_address' AND rank <= 100) OR (dimension = 'endpoint' AND rank <= 10))
"""


def window_sql_statistics(spark: SparkSession, data_dir: str, length: str = LENGTH, slide: str = SLIDE) -> DataFrame:
    """The per-window statistics answered by SQL over the ``logs`` table."""
    length_s, slide_s = windows.check_window(length, slide)
    register_logs(line_records(spark, data_dir))
    return spark.sql(WINDOW_STATISTICS_SQL.format(length=f"{length_s} seconds", slide=f"{slide_s} seconds"))


# Independent DuckDB statements (30 s windows sliding by 10 s over event_time), for tests.
_DUCKDB_WINDOWED = (
    "WITH " + rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines")
    + ", windowed AS (SELECT make_timestamptz((epoch_us(event_time) // 10000000 - k) * 10000000) AS window_start,"
    " * FROM records, range(3) t(k) WHERE event_time IS NOT NULL)"
)
DUCKDB_WINDOW_STATISTICS = (
    _DUCKDB_WINDOWED + "," + statistics.DUCKDB_LOG_STATISTICS.replace("FROM records", "FROM windowed").replace("{by}", "window_start,")
    .replace("{group_all}", "GROUP BY window_start")
    + "SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, * EXCLUDE (window_start)"
    " FROM statistics"
)
DUCKDB_WINDOW_CONTENT_SIZE_STATS = (
    "SELECT window_start, window_end, hits, size_sum, size_min, size_max, size_avg FROM ("
    + DUCKDB_WINDOW_STATISTICS + ") WHERE dimension = 'all'"
)
DUCKDB_WINDOW_RESPONSE_CODE_COUNTS = (
    "SELECT window_start, window_end, CAST(key AS INTEGER) AS response_code, hits FROM ("
    + DUCKDB_WINDOW_STATISTICS + ") WHERE dimension = 'response_code'"
)
DUCKDB_WINDOW_FREQUENT_IPS = (
    _DUCKDB_WINDOWED + " SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, ip_address, count(*) AS hits"
    " FROM windowed GROUP BY window_start, ip_address HAVING count(*) > 10"
)
DUCKDB_WINDOW_TOP_ENDPOINTS = (
    "SELECT window_start, window_end, rank, key AS endpoint, hits FROM ("
    + DUCKDB_WINDOW_STATISTICS + ") WHERE dimension = 'endpoint'"
)
