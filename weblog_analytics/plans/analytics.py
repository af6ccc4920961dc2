"""Analyses of the collected traffic: series, breakdowns, clients, visits and files.

Each job takes the Spark session and the folder holding the log tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import utc_day
from weblog_analytics.operators import clients, files, percentiles, sessions, statistics, traffic, windows
from weblog_analytics.plans.batch_reports import line_records
from weblog_analytics.sources import records as rec
from weblog_analytics.sources import tables


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_traffic(line_records(spark, data_dir))


def status_class_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.status_class_daily(line_records(spark, data_dir))


def error_rate_by_endpoint(spark: SparkSession, data_dir: str, min_hits: int = 100) -> DataFrame:
    return traffic.error_rate_by_endpoint(line_records(spark, data_dir), min_hits)


def top_endpoints_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return traffic.top_endpoints_per_day(line_records(spark, data_dir), k)


def not_found_endpoints(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return traffic.not_found_endpoints(line_records(spark, data_dir), k)


def bandwidth_by_client(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return traffic.bandwidth_by_client(line_records(spark, data_dir), k)


def method_protocol_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.method_protocol_cube(line_records(spark, data_dir))


def endpoint_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.endpoint_prefix_rollup(line_records(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str, factor: float = 3.0, min_requests: int = 20) -> DataFrame:
    return traffic.traffic_spikes(line_records(spark, data_dir), factor, min_requests)


def error_bursts(spark: SparkSession, data_dir: str, min_errors: int = 5, min_share: float = 0.2) -> DataFrame:
    return traffic.error_bursts(line_records(spark, data_dir), min_errors, min_share)


def distinct_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.distinct_clients_daily(line_records(spark, data_dir))


def approx_distinct_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.approx_distinct_clients_daily(line_records(spark, data_dir))


def new_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.new_clients_daily(line_records(spark, data_dir))


def authenticated_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.authenticated_user_activity(line_records(spark, data_dir))


def client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.client_features(line_records(spark, data_dir))


def size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return percentiles.size_percentiles(line_records(spark, data_dir))


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return percentiles.approx_size_percentiles(line_records(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return sessions.client_sessions(line_records(spark, data_dir), gap_seconds)


def endpoint_transitions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return sessions.endpoint_transitions(line_records(spark, data_dir), gap_seconds)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.redelivered_files(tables.log_files(spark, data_dir), tables.access_lines(spark, data_dir))


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_audit(tables.log_files(spark, data_dir), tables.access_lines(spark, data_dir))


def server_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.server_daily_traffic(tables.log_files(spark, data_dir), line_records(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.duplicate_records(tables.access_records(spark, data_dir))


def daily_restatement(spark: SparkSession, data_dir: str, delay_seconds: int = 21600) -> DataFrame:
    """Which nightly reports miss late files or count a shipment twice, and what they should say."""
    lines = tables.access_lines(spark, data_dir)
    return files.daily_restatement(tables.log_files(spark, data_dir), lines, rec.parse_lines(lines), delay_seconds)


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four statistics per UTC day of the requests' own time."""
    records = traffic.timed(line_records(spark, data_dir)).withColumn("day", utc_day(F.col("event_time")))
    return statistics.log_statistics(records, by=["day"])


# Independent DuckDB statements of the jobs above, used by tests. Each starts
# from the DuckDB parse of the line table; times are taken in UTC.
_RECORDS = "WITH " + rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines")
_UTC = "timezone('UTC', event_time)"

DUCKDB_HOURLY_TRAFFIC = _RECORDS + f"""
SELECT timezone('UTC', date_trunc('hour', {_UTC})) AS hour, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS bytes, count(DISTINCT ip_address) AS clients,
       count(*) FILTER (WHERE response_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS server_errors
FROM records WHERE event_time IS NOT NULL GROUP BY 1
"""

DUCKDB_STATUS_CLASS_DAILY = _RECORDS + f"""
, c AS (SELECT CAST({_UTC} AS DATE) AS day, CAST(response_code // 100 AS VARCHAR) || 'xx' AS status_class,
               count(*) AS requests
        FROM records WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT day, status_class, requests, requests / sum(requests) OVER (PARTITION BY day) AS share FROM c
"""

DUCKDB_ERROR_RATE_BY_ENDPOINT = _RECORDS + """
SELECT split_part(endpoint, '?', 1) AS endpoint, count(*) AS hits,
       count(*) FILTER (WHERE response_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE response_code BETWEEN 400 AND 599)) / count(*) AS error_share
FROM records GROUP BY 1 HAVING count(*) >= 100
"""

DUCKDB_TOP_ENDPOINTS_PER_DAY = _RECORDS + f"""
, c AS (SELECT CAST({_UTC} AS DATE) AS day, endpoint, count(*) AS hits
        FROM records WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, endpoint, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, endpoint) AS rank FROM c)
WHERE rank <= 10
"""

DUCKDB_NOT_FOUND_ENDPOINTS = _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, endpoint) AS INTEGER) AS rank, endpoint,
       count(*) AS hits, count(DISTINCT ip_address) AS clients
FROM records WHERE response_code = 404 GROUP BY endpoint ORDER BY rank LIMIT 50
"""

DUCKDB_BANDWIDTH_BY_CLIENT = _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY sum(content_size) DESC, ip_address) AS INTEGER) AS rank, ip_address,
       CAST(sum(content_size) AS BIGINT) AS bytes, count(*) AS requests
FROM records GROUP BY ip_address ORDER BY rank LIMIT 100
"""

DUCKDB_METHOD_PROTOCOL_CUBE = _RECORDS + """
, r AS (SELECT method, protocol, CAST(response_code // 100 AS VARCHAR) || 'xx' AS status_class FROM records)
SELECT method, protocol, status_class,
       CAST(grouping(method) + grouping(protocol) + grouping(status_class) AS INTEGER) AS level,
       count(*) AS requests
FROM r GROUP BY CUBE (method, protocol, status_class)
"""

DUCKDB_ENDPOINT_PREFIX_ROLLUP = _RECORDS + """
, p AS (SELECT list_filter(string_split(split_part(endpoint, '?', 1), '/'), lambda s: s <> '') AS segs,
               content_size FROM records),
q AS (SELECT '/' || coalesce(segs[1], '') AS prefix1,
             CASE WHEN len(segs) >= 2 THEN '/' || segs[1] || '/' || segs[2] END AS prefix2, content_size FROM p)
SELECT prefix1, prefix2, 0 AS level, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM q GROUP BY 1, 2
UNION ALL
SELECT prefix1, NULL, 1, count(*), CAST(sum(content_size) AS BIGINT) FROM q GROUP BY 1
"""

DUCKDB_DISTINCT_CLIENTS_DAILY = _RECORDS + f"""
SELECT CAST({_UTC} AS DATE) AS day, count(DISTINCT ip_address) AS clients,
       count(DISTINCT user_id) FILTER (WHERE user_id <> '-') AS users
FROM records WHERE event_time IS NOT NULL GROUP BY 1
"""

DUCKDB_NEW_CLIENTS_DAILY = _RECORDS + f"""
, a AS (SELECT DISTINCT ip_address, CAST({_UTC} AS DATE) AS day FROM records WHERE event_time IS NOT NULL),
f AS (SELECT ip_address, min(day) AS first_day FROM a GROUP BY 1)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_clients,
       count(*) FILTER (WHERE day > first_day) AS returning_clients
FROM a JOIN f USING (ip_address) GROUP BY day
"""

DUCKDB_AUTHENTICATED_USER_ACTIVITY = _RECORDS + """
SELECT user_id, count(*) AS requests, count(DISTINCT ip_address) AS addresses,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM records WHERE user_id <> '-' GROUP BY user_id
"""

DUCKDB_CLIENT_FEATURES = _RECORDS + f"""
SELECT ip_address, count(*) AS requests, count(DISTINCT endpoint) AS endpoints,
       (count(*) FILTER (WHERE method = 'HEAD')) / count(*) AS head_share,
       (count(*) FILTER (WHERE response_code BETWEEN 400 AND 599)) / count(*) AS error_share,
       (count(*) FILTER (WHERE response_code = 404)) / count(*) AS not_found_share,
       avg(CAST(content_size AS DOUBLE)) AS avg_size,
       count(DISTINCT date_trunc('minute', {_UTC})) AS active_minutes,
       CAST(max(CASE WHEN user_id <> '-' THEN 1 ELSE 0 END) AS INTEGER) AS has_user
FROM records GROUP BY ip_address
"""

DUCKDB_SIZE_PERCENTILES = _RECORDS + """
, s AS (SELECT response_code, content_size,
               row_number() OVER (PARTITION BY response_code ORDER BY content_size) AS pos,
               count(*) OVER (PARTITION BY response_code) AS n FROM records)
SELECT response_code, max(n) AS requests,
       min(content_size) FILTER (WHERE pos >= ceil(0.5 * n)) AS p50,
       min(content_size) FILTER (WHERE pos >= ceil(0.9 * n)) AS p90,
       min(content_size) FILTER (WHERE pos >= ceil(0.99 * n)) AS p99,
       max(content_size) AS max_size
FROM s GROUP BY response_code
"""

DUCKDB_SERVER_DAILY_TRAFFIC = _RECORDS + f"""
SELECT f.server, CAST(timezone('UTC', r.event_time) AS DATE) AS day, count(*) AS requests,
       CAST(sum(r.content_size) AS BIGINT) AS bytes
FROM records r JOIN log_files f USING (file_id) WHERE r.event_time IS NOT NULL GROUP BY 1, 2
"""

DUCKDB_DUPLICATE_RECORDS = """
SELECT min(record_id) AS keep_id, count(*) - 1 AS copies, ip_address, date_time, endpoint
FROM access_records
GROUP BY ip_address, client_identd, user_id, date_time, method, endpoint, protocol, response_code, content_size
HAVING count(*) > 1
"""

DUCKDB_DAILY_STATISTICS = (
    "WITH " + rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines")
    + f", dated AS (SELECT CAST({_UTC} AS DATE) AS day, * FROM records WHERE event_time IS NOT NULL),"
    + statistics.DUCKDB_LOG_STATISTICS.replace("FROM records", "FROM dated").replace("{by}", "day,")
    .replace("{group_all}", "GROUP BY day").replace("PARTITION BY day, dimension", "PARTITION BY day, dimension")
    + "SELECT * FROM statistics"
)


def event_time_window_stats(spark: SparkSession, data_dir: str, length: str = "1 hour",
                            slide: str = "1 minute") -> DataFrame:
    """Requests and sizes per sliding window of the requests' own time, late lines included."""
    return windows.window_size_stats(line_records(spark, data_dir), "event_time", length, slide)


def window_assign(spark: SparkSession, data_dir: str, length: str = "30 seconds",
                  slide: str = "10 seconds") -> DataFrame:
    """Each request placed into every sliding event-time window that covers it."""
    r = line_records(spark, data_dir).select("file_id", "line_no", "event_time")
    out = windows.window_assign(r, "event_time", length, slide)
    return out.select("file_id", "line_no", "window_start", "window_end", "event_time")

DUCKDB_EVENT_TIME_WINDOW_STATS = _RECORDS + """
, w AS (SELECT (epoch_us(event_time) // 60000000 - k) * 60000000 AS ws, content_size
        FROM records, range(60) t(k) WHERE event_time IS NOT NULL)
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 3600000000) AS window_end, count(*) AS hits,
       CAST(sum(content_size) AS BIGINT) AS size_sum, min(content_size) AS size_min, max(content_size) AS size_max,
       CAST(sum(content_size) // count(*) AS BIGINT) AS size_avg
FROM w GROUP BY ws
"""

DUCKDB_WINDOW_ASSIGN = _RECORDS + """
SELECT file_id, line_no, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 30000000) AS window_end,
       event_time
FROM (SELECT file_id, line_no, event_time, (epoch_us(event_time) // 10000000 - k) * 10000000 AS ws
      FROM records, range(3) t(k) WHERE event_time IS NOT NULL)
"""

_SESSIONS = """
, t AS (SELECT *, lag(event_time) OVER (PARTITION BY ip_address ORDER BY event_time, file_id, line_no) AS prev
        FROM {src} WHERE event_time IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
          OVER (PARTITION BY ip_address ORDER BY event_time, file_id, line_no ROWS UNBOUNDED PRECEDING) AS sid
      FROM t)
"""

DUCKDB_VISITS = _RECORDS + _SESSIONS.replace("{src}", "records")

DUCKDB_CLIENT_SESSIONS = DUCKDB_VISITS + """
SELECT ip_address, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       count(DISTINCT endpoint) AS endpoints, CAST(sum(content_size) AS BIGINT) AS bytes
FROM n GROUP BY ip_address, sid
"""

DUCKDB_ENDPOINT_TRANSITIONS = DUCKDB_VISITS + """
, views AS (SELECT * REPLACE (split_part(endpoint, '?', 1) AS endpoint) FROM n
            WHERE method = 'GET' AND response_code BETWEEN 200 AND 399),
m AS (SELECT ip_address, sid, endpoint,
             lag(endpoint) OVER (PARTITION BY ip_address, sid ORDER BY event_time, file_id, line_no) AS prev_endpoint
      FROM views)
SELECT prev_endpoint AS from_endpoint, endpoint AS to_endpoint, count(*) AS transitions,
       count(DISTINCT (ip_address, sid)) AS sessions
FROM m WHERE prev_endpoint IS NOT NULL AND prev_endpoint <> endpoint GROUP BY 1, 2
"""

DUCKDB_TRAFFIC_SPIKES = _RECORDS + """
, m AS (SELECT epoch_us(event_time) // 60000000 AS mi, count(*) AS requests FROM records
        WHERE event_time IS NOT NULL GROUP BY 1),
b AS (SELECT a.mi, a.requests, coalesce(sum(p.requests), 0) / 60.0 AS baseline
      FROM m a LEFT JOIN m p ON p.mi >= a.mi - 60 AND p.mi < a.mi GROUP BY a.mi, a.requests)
SELECT make_timestamptz(mi * 60000000) AS minute, requests, baseline FROM b
WHERE requests >= 20 AND requests > 3 * baseline
"""

DUCKDB_ERROR_BURSTS = _RECORDS + """
, m AS (SELECT epoch_us(event_time) // 60000000 AS mi, count(*) AS requests,
               count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS server_errors
        FROM records WHERE event_time IS NOT NULL GROUP BY 1),
q AS (SELECT *, server_errors / requests AS error_share FROM m
      WHERE server_errors >= 5 AND server_errors / requests >= 0.2),
i AS (SELECT *, mi - row_number() OVER (ORDER BY mi) AS island FROM q)
SELECT make_timestamptz(mi * 60000000) AS minute, requests, server_errors, error_share,
       make_timestamptz(min(mi) OVER (PARTITION BY island) * 60000000) AS burst_start
FROM i
"""

DUCKDB_FILE_AUDIT = """
WITH
""" + rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines") + """
, c AS (SELECT l.file_id, l.line_no, r.file_id IS NOT NULL AS valid, r.event_time
        FROM access_lines l LEFT JOIN records r USING (file_id, line_no)),
w AS (SELECT *, max(event_time) OVER (PARTITION BY file_id ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM c),
a AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid,
             count(*) FILTER (WHERE NOT valid) AS rejected,
             count(*) FILTER (WHERE valid AND event_time IS NULL) AS unreadable_time,
             min(event_time) AS first_event, max(event_time) AS last_event,
             count(*) FILTER (WHERE valid AND epoch_us(before) - epoch_us(event_time) > 3600000000) AS late_lines
      FROM w GROUP BY file_id)
SELECT f.file_id, f.path, f.server, coalesce(a.lines, 0) AS lines, coalesce(a.valid, 0) AS valid,
       coalesce(a.rejected, 0) AS rejected, coalesce(a.unreadable_time, 0) AS unreadable_time,
       a.first_event, a.last_event, coalesce(a.late_lines, 0) AS late_lines
FROM log_files f LEFT JOIN a USING (file_id)
"""

DUCKDB_REDELIVERED_FILES = """
WITH c AS (SELECT file_id, count(*) AS n, string_agg(value, chr(10) ORDER BY line_no) AS body
           FROM access_lines GROUP BY file_id),
f AS (SELECT c.*, l.path, l.modified_at FROM c JOIN log_files l USING (file_id)),
o AS (SELECT *, first_value(file_id) OVER (PARTITION BY n, body ORDER BY modified_at, file_id) AS original_file_id
      FROM f)
SELECT file_id, original_file_id, path FROM o WHERE file_id <> original_file_id
"""

DUCKDB_DAILY_RESTATEMENT = DUCKDB_REDELIVERED_FILES.replace("SELECT file_id, original_file_id", ", copies AS (SELECT file_id").replace(
    ", path FROM o WHERE file_id <> original_file_id", " FROM o WHERE file_id <> original_file_id),") + (
    rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines")) + f"""
, d AS (SELECT CAST({_UTC} AS DATE) AS day, content_size AS b, file_id IN (SELECT file_id FROM copies) AS copy,
               timezone('UTC', modified_at) < CAST({_UTC} AS DATE) + INTERVAL 30 HOUR AS seen
        FROM records JOIN log_files USING (file_id) WHERE event_time IS NOT NULL)
SELECT day, count(*) FILTER (seen) AS published_requests, CAST(coalesce(sum(b) FILTER (seen), 0) AS BIGINT) AS published_bytes,
       count(*) FILTER (NOT copy AND NOT seen) AS late_requests, count(*) FILTER (copy AND seen) AS copied_requests,
       count(*) FILTER (NOT copy) AS corrected_requests,
       CAST(coalesce(sum(b) FILTER (NOT copy), 0) AS BIGINT) AS corrected_bytes
FROM d GROUP BY day
"""
