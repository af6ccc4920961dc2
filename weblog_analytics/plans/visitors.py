"""What visitors do on the site: who they are, where visits begin and end, what they search and which links fail them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblog_analytics.operators import clients, recommendations, sessions, traffic
from weblog_analytics.plans.analytics import DUCKDB_VISITS
from weblog_analytics.plans.batch_reports import line_records
from weblog_analytics.sources import records as rec
from weblog_analytics.sources import tables


def visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client address with the visitor it belongs to: addresses that share logged-in users are one visitor."""
    return clients.visitor_groups(line_records(spark, data_dir))


def endpoint_recommendations(spark: SparkSession, data_dir: str, k: int = 5, gap_seconds: int = 1800) -> DataFrame:
    """For each page the ``k`` pages most often viewed in the same visit."""
    return recommendations.also_viewed(sessions.visit_pages(line_records(spark, data_dir), gap_seconds), k)


def entry_exit_pages(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Where visits begin and end, and which entry pages lose the visitor at once."""
    return sessions.entry_exit_pages(line_records(spark, data_dir), gap_seconds)


def conversion_by_page(spark: SparkSession, data_dir: str, goal: str = "/api/v2/orders", gap_seconds: int = 1800) -> DataFrame:
    """Which pages lead visitors to an order and which don't."""
    return sessions.conversion_by_page(line_records(spark, data_dir), goal, gap_seconds)


def concurrent_visits(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """How many visits are open at the same time, hour by hour."""
    return sessions.concurrent_visits(line_records(spark, data_dir), gap_seconds)


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's new clients come back in the weeks after."""
    return clients.client_retention(line_records(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str, name: str = "q") -> DataFrame:
    """What visitors look for in the site search, however their browser encoded it."""
    return traffic.search_terms(line_records(spark, data_dir), name)


def broken_link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages link to missing ones."""
    return traffic.broken_link_sources(rec.referred_records(tables.access_lines(spark, data_dir)))


# Independent DuckDB statements of the jobs above, used by tests.
_RECORDS = rec.DUCKDB_RECORDS_CTE.replace("{lines}", "access_lines")

DUCKDB_VISITOR_GROUPS = "WITH RECURSIVE " + _RECORDS + """
, seen AS (SELECT DISTINCT ip_address, user_id FROM records WHERE user_id <> '-'),
linked AS (SELECT DISTINCT a.ip_address AS a, b.ip_address AS b FROM seen a JOIN seen b USING (user_id)),
reached(a, b) AS (SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b),
member AS (SELECT a AS ip_address, min(b) AS visitor FROM reached GROUP BY a),
own AS (SELECT ip_address, count(*) AS requests FROM records GROUP BY ip_address),
placed AS (SELECT o.ip_address, coalesce(m.visitor, o.ip_address) AS visitor, o.requests
           FROM own o LEFT JOIN member m USING (ip_address)),
users AS (SELECT p.visitor, count(DISTINCT s.user_id) AS users FROM placed p JOIN seen s USING (ip_address) GROUP BY 1)
SELECT ip_address, p.visitor, count(*) OVER (PARTITION BY p.visitor) AS addresses, coalesce(u.users, 0) AS users, requests
FROM placed p LEFT JOIN users u USING (visitor)
"""

_VIEWS = DUCKDB_VISITS + """
, views AS (SELECT * REPLACE (split_part(endpoint, '?', 1) AS endpoint) FROM n
            WHERE method = 'GET' AND response_code BETWEEN 200 AND 399)
"""

DUCKDB_ENDPOINT_RECOMMENDATIONS = _VIEWS + """
, held AS (SELECT DISTINCT ip_address, sid, endpoint FROM views),
pairs AS (SELECT a.endpoint, b.endpoint AS recommended, count(*) AS together
          FROM held a JOIN held b USING (ip_address, sid) WHERE a.endpoint <> b.endpoint GROUP BY 1, 2 HAVING count(*) >= 2),
placed AS (SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY together DESC, recommended) AS rank FROM pairs)
SELECT endpoint, CAST(rank AS INTEGER) AS rank, recommended, together FROM placed WHERE rank <= 5
"""

DUCKDB_ENTRY_EXIT_PAGES = _VIEWS + """
, visits AS (SELECT arg_min(endpoint, (event_time, file_id, line_no)) AS entry,
                    arg_max(endpoint, (event_time, file_id, line_no)) AS exit, count(DISTINCT endpoint) AS pages
             FROM views GROUP BY ip_address, sid),
ends AS (SELECT entry AS endpoint, 1 AS entries, 0 AS exits, CAST(pages = 1 AS INTEGER) AS bounces FROM visits
         UNION ALL SELECT exit, 0, 1, 0 FROM visits)
SELECT endpoint, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits,
       CAST(sum(bounces) AS BIGINT) AS bounces
FROM ends GROUP BY endpoint
"""

DUCKDB_CONVERSION_BY_PAGE = _VIEWS + """
, goals AS (SELECT ip_address, sid, min(event_time) AS goal_at FROM n
            WHERE method = 'POST' AND split_part(endpoint, '?', 1) = '/api/v2/orders' AND response_code BETWEEN 200 AND 299
            GROUP BY ALL),
held AS (SELECT DISTINCT ip_address, sid, endpoint, goal_at FROM views LEFT JOIN goals USING (ip_address, sid)
         WHERE goal_at IS NULL OR event_time <= goal_at)
SELECT endpoint AS page, count(*) AS visits, count(goal_at) AS conversions, count(goal_at) / count(*) AS share
FROM held GROUP BY endpoint
"""

DUCKDB_CONCURRENT_VISITS = DUCKDB_VISITS + """
, visits AS (SELECT epoch_us(min(event_time)) AS s, epoch_us(max(event_time)) AS e FROM n GROUP BY ip_address, sid),
hours AS (SELECT s, unnest(generate_series(s // 3600000000, e // 3600000000)) AS hour FROM visits),
instants AS (SELECT DISTINCT hour, greatest(s, hour * 3600000000) AS t FROM hours),
open AS (SELECT hour, t, count(*) AS n FROM instants JOIN visits ON s <= t AND e >= t GROUP BY hour, t),
busiest AS (SELECT * FROM open QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, t) = 1)
SELECT make_timestamptz(hour * 3600000000) AS hour, count(*) AS visits, any_value(n) AS peak, make_timestamptz(any_value(t)) AS peak_at
FROM hours JOIN busiest USING (hour) GROUP BY hour
"""

DUCKDB_CLIENT_RETENTION = "WITH " + _RECORDS + """
, active AS (SELECT DISTINCT ip_address, CAST(floor((epoch_us(event_time) / 86400000000 + 3) / 7) AS INTEGER) AS week
             FROM records WHERE event_time >= TIMESTAMPTZ '1971-01-01 00:00:00+00'),
cohorts AS (SELECT ip_address, min(week) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY 1)
SELECT DATE '1969-12-29' + cohort * 7 AS cohort_week, week - cohort AS weeks_later, count(*) AS clients, count(*) / any_value(size) AS share
FROM active JOIN cohorts USING (ip_address) JOIN sizes USING (cohort) GROUP BY cohort, week
"""

DUCKDB_SEARCH_TERMS = "WITH " + _RECORDS + r"""
, raw AS (SELECT ip_address, regexp_extract(endpoint, '^[^?]*\?(?:[^#&]*&)*?q=([^#&]*)', 1) AS value FROM records
          WHERE regexp_matches(endpoint, '^[^?]*\?(?:[^#&]*&)*?q=')),
pieces AS (SELECT ip_address, string_split(replace(value, '+', ' '), '%') AS p FROM raw
           WHERE NOT regexp_matches(regexp_replace(value, '%[0-9A-Fa-f]{2}', '', 'g'), '%')),
decoded AS (SELECT ip_address, TRY(decode(unhex(hex(p[1]) || array_to_string(
              list_transform(p[2:], lambda s: s[1:2] || hex(s[3:])), '')))) AS value FROM pieces),
terms AS (SELECT ip_address, trim(regexp_replace(lower(value), ' +', ' ', 'g'), ' ') AS term FROM decoded)
SELECT term, count(*) AS searches, count(DISTINCT ip_address) AS clients FROM terms WHERE term <> '' GROUP BY term
"""

DUCKDB_BROKEN_LINK_SOURCES = r"""
WITH g AS (
  SELECT regexp_extract(value,
      '^(\S+) \S+ \S+ \[([\w:/]+\s[+\-]\d{4})\] "\S+ (\S+) \S+" (\d{3}) (\d+) "([^"]*)"',
      ['ip_address', 'date_time', 'endpoint', 'code', 'size', 'referrer']) AS g
  FROM access_lines)
SELECT g.referrer AS referrer, g.endpoint AS endpoint, count(*) AS hits, count(DISTINCT g.ip_address) AS clients,
       max(try_strptime(g.date_time, '%d/%b/%Y:%H:%M:%S %z')) AS last_seen
FROM g WHERE g.code = '404' AND TRY_CAST(g.size AS BIGINT) IS NOT NULL AND g.referrer NOT IN ('', '-') GROUP BY 1, 2
"""
