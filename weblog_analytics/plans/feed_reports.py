"""Batch analyses of the live line feed: delivery delays and the monitor's comparisons.

The feed delivers at least once, so rows with the same ``seq`` are copies of
one message; every job here counts each message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import MICROS_PER_SECOND, floor_to_seconds
from weblog_analytics.operators import compare, statistics, windows
from weblog_analytics.operators.percentiles import nearest_rank_percentiles
from weblog_analytics.sources import records as rec
from weblog_analytics.sources import tables

FEED_KEEP = ("seq", "received_at", "source")


def unique_messages(feed: DataFrame) -> DataFrame:
    """One row per ``seq``; redelivered copies are identical rows."""
    return feed.dropDuplicates(["seq"])


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages of the feed, once each, parsed, with seq, received_at and source."""
    return rec.parse_lines(unique_messages(tables.feed_lines(spark, data_dir)), keep=FEED_KEEP)


def _lag_micros() -> F.Column:
    return F.unix_micros("received_at") - F.unix_micros("event_time")


def late_feed_lines(spark: SparkSession, data_dir: str, threshold_seconds: int = 60) -> DataFrame:
    """Messages delivered more than ``threshold_seconds`` after the time written in their line."""
    r = feed_records(spark, data_dir).where(F.col("event_time").isNotNull())
    late = r.where(_lag_micros() > threshold_seconds * MICROS_PER_SECOND)
    return late.select(
        "seq", "event_time", "received_at",
        F.expr(f"(unix_micros(received_at) - unix_micros(event_time)) div {MICROS_PER_SECOND}").alias("lag_seconds"),
    )


def arrival_lag_stats(spark: SparkSession, data_dir: str, bucket_seconds: int = 300) -> DataFrame:
    """Per five minutes of arrival: messages and the median, 99th percentile and maximum delay."""
    r = feed_records(spark, data_dir).where(F.col("event_time").isNotNull())
    lags = r.select(
        floor_to_seconds(F.col("received_at"), bucket_seconds).alias("bucket_start"),
        (_lag_micros() / F.lit(float(MICROS_PER_SECOND))).alias("lag"),
    )
    p = nearest_rank_percentiles(lags, "bucket_start", "lag", (("p50_lag", 0.5), ("p99_lag", 0.99)))
    return p.select("bucket_start", F.col("_n").alias("messages"), "p50_lag", "p99_lag", F.col("_max").alias("max_lag"))


def _scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.scoped_keyed(feed_records(spark, data_dir))


def compare_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.compare_size_stats(_scoped(spark, data_dir))


def compare_response_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.compare_response_codes(_scoped(spark, data_dir))


def compare_frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.compare_frequent_ips(_scoped(spark, data_dir))


def compare_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.compare_top_endpoints(_scoped(spark, data_dir))


def window_empty_intervals(spark: SparkSession, data_dir: str, length: str = "30 seconds",
                           slide: str = "10 seconds") -> DataFrame:
    """Windows of arrival time, between the first and last message, in which nothing arrived."""
    return windows.empty_windows(feed_records(spark, data_dir), "received_at", length, slide)


# Independent DuckDB statements of the feed jobs, used by tests.
_FEED_RECORDS = (
    "WITH unique_feed AS (SELECT * EXCLUDE (_rn) FROM "
    "(SELECT *, row_number() OVER (PARTITION BY seq) AS _rn FROM feed_lines) WHERE _rn = 1),"
    + rec.DUCKDB_RECORDS_CTE.replace("{lines}", "unique_feed")
)

DUCKDB_LATE_FEED_LINES = _FEED_RECORDS + """
SELECT seq, event_time, received_at, (epoch_us(received_at) - epoch_us(event_time)) // 1000000 AS lag_seconds
FROM records WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > 60000000
"""

DUCKDB_ARRIVAL_LAG_STATS = _FEED_RECORDS + """
, l AS (SELECT make_timestamptz((epoch_us(received_at) // 300000000) * 300000000) AS bucket_start,
               (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag
        FROM records WHERE event_time IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY lag) AS pos,
             count(*) OVER (PARTITION BY bucket_start) AS n FROM l)
SELECT bucket_start, max(n) AS messages, min(lag) FILTER (WHERE pos >= ceil(0.5 * n)) AS p50_lag,
       min(lag) FILTER (WHERE pos >= ceil(0.99 * n)) AS p99_lag, max(lag) AS max_lag
FROM o GROUP BY bucket_start
"""

_SCOPED = _FEED_RECORDS + """
, e AS (SELECT (max(epoch_us(received_at)) // 5000000 + 1) * 5000000 AS end_us FROM records),
s AS (SELECT r.*, epoch_us(r.received_at) >= e.end_us - 30000000 AND epoch_us(r.received_at) < e.end_us AS last
      FROM records r, e)
"""

DUCKDB_COMPARE_SIZE_STATS = _SCOPED + """
, t AS (SELECT count(*) AS n, sum(content_size) AS s, min(content_size) AS mn, max(content_size) AS mx,
               count(*) FILTER (WHERE last) AS wn, sum(content_size) FILTER (WHERE last) AS ws,
               min(content_size) FILTER (WHERE last) AS wmn, max(content_size) FILTER (WHERE last) AS wmx FROM s)
SELECT 'lines' AS metric, n AS all_time, wn AS last_window FROM t
UNION ALL SELECT 'avg', CAST(s // nullif(n, 0) AS BIGINT), CAST(ws // nullif(wn, 0) AS BIGINT) FROM t
UNION ALL SELECT 'min', mn, wmn FROM t
UNION ALL SELECT 'max', mx, wmx FROM t
"""

DUCKDB_COMPARE_RESPONSE_CODES = _SCOPED + """
SELECT response_code, count(*) AS all_time, count(*) FILTER (WHERE last) AS last_window FROM s GROUP BY 1
"""

_PAIRED = _SCOPED + """
, a AS (SELECT {key} AS key, count(*) AS hits FROM s GROUP BY 1),
w AS (SELECT {key} AS key, count(*) AS hits FROM s WHERE last GROUP BY 1),
ra AS (SELECT key, row_number() OVER (ORDER BY hits DESC, key) AS rank FROM a WHERE hits > {min_hits}),
rw AS (SELECT key, row_number() OVER (ORDER BY hits DESC, key) AS rank FROM w WHERE hits > {min_hits})
SELECT CAST(ra.rank AS INTEGER) AS rank, ra.key AS all_time, rw.key AS last_window
FROM ra LEFT JOIN rw USING (rank) WHERE ra.rank <= {cap}
"""

DUCKDB_COMPARE_FREQUENT_IPS = (
    _PAIRED.replace("{key}", "ip_address").replace("{min_hits}", "10").replace("{cap}", "100")
)
DUCKDB_COMPARE_TOP_ENDPOINTS = (
    _PAIRED.replace("{key}", "endpoint").replace("{min_hits}", "0").replace("{cap}", "10")
)

DUCKDB_WINDOW_EMPTY_INTERVALS = _FEED_RECORDS + """
, p AS (SELECT DISTINCT (epoch_us(received_at) // 10000000) * 10000000 AS pane FROM records),
b AS (SELECT min(pane) - 20000000 AS lo, max(pane) AS hi FROM p),
c AS (SELECT unnest(range(lo, hi + 1, 10000000)) AS ws FROM b),
o AS (SELECT DISTINCT pane - k * 10000000 AS ws FROM p, range(3) t(k))
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 30000000) AS window_end, 0 AS lines
FROM c WHERE ws NOT IN (SELECT ws FROM o)
"""

DUCKDB_RUNNING_LOG_REPORT = (
    _FEED_RECORDS + ","
    + statistics.DUCKDB_LOG_STATISTICS.replace("{by}", "").replace("{group_all}", "")
    + "SELECT * FROM statistics"
)

DUCKDB_RUNNING_BOTTOM_ENDPOINTS = _FEED_RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY count(*), endpoint) AS INTEGER) AS rank, endpoint, count(*) AS hits
FROM records GROUP BY endpoint ORDER BY rank LIMIT 10
"""

DUCKDB_FEED_TO_TABLE = _FEED_RECORDS + """
SELECT seq, received_at, source, ip_address, client_identd, user_id, date_time, method, endpoint, protocol,
       response_code, content_size, event_time
FROM records
"""

DUCKDB_WINDOW_LOG_REPORT = (
    _FEED_RECORDS
    + ", windowed AS (SELECT make_timestamptz((epoch_us(received_at) // 10000000 - k) * 10000000) AS window_start,"
    " * FROM records, range(3) t(k)),"
    + statistics.DUCKDB_LOG_STATISTICS.replace("FROM records", "FROM windowed").replace("{by}", "window_start,")
    .replace("{group_all}", "GROUP BY window_start")
    + "SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, * EXCLUDE (window_start)"
    " FROM statistics"
)

DUCKDB_TRAFFIC_MONITOR = (
    _SCOPED
    + ", scoped AS (SELECT 'all_time' AS scope, * FROM s UNION ALL"
    " SELECT 'last_window' AS scope, * FROM s WHERE last),"
    + statistics.DUCKDB_LOG_STATISTICS.replace("FROM records", "FROM scoped").replace("{by}", "scope,")
    .replace("{group_all}", "GROUP BY scope")
    + "SELECT * FROM statistics"
)

DUCKDB_RUNNING_CONTENT_SIZE_STATS = "SELECT * FROM (" + DUCKDB_RUNNING_LOG_REPORT + ") WHERE dimension = 'all'"
DUCKDB_RUNNING_RESPONSE_CODE_COUNTS = (
    "SELECT * FROM (" + DUCKDB_RUNNING_LOG_REPORT + ") WHERE dimension = 'response_code'"
)
DUCKDB_RUNNING_FREQUENT_IPS = (
    _FEED_RECORDS + " SELECT ip_address, count(*) AS hits FROM records GROUP BY ip_address HAVING count(*) > 10"
)
DUCKDB_RUNNING_TOP_ENDPOINTS = "SELECT * FROM (" + DUCKDB_RUNNING_LOG_REPORT + ") WHERE dimension = 'endpoint'"
