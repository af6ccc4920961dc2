"""Every job that has an independent DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import pytest
from support import diff, duckdb_over, duckdb_rows, scale_dir, spark_rows

from weblog_analytics.plans import analytics, batch_reports, export_jobs, feed_reports, sql_reports, visitors, window_reports
from weblog_analytics.streaming import ingest, running

CASES = {
    "batch_log_report": (batch_reports.batch_log_report, batch_reports.DUCKDB_BATCH_LOG_REPORT),
    "sql_log_report": (sql_reports.sql_log_report, batch_reports.DUCKDB_BATCH_LOG_REPORT),
    "parse_access_lines": (batch_reports.parse_access_lines, batch_reports.DUCKDB_PARSE_ACCESS_LINES),
    "reject_lines": (batch_reports.reject_lines, batch_reports.DUCKDB_REJECT_LINES),
    "ip_counts": (batch_reports.ip_counts, batch_reports.DUCKDB_IP_COUNTS),
    "endpoint_counts": (batch_reports.endpoint_counts, batch_reports.DUCKDB_ENDPOINT_COUNTS),
    "frequent_ips": (batch_reports.frequent_ips, batch_reports.DUCKDB_FREQUENT_IPS),
    "top_endpoints": (batch_reports.top_endpoints, batch_reports.DUCKDB_TOP_ENDPOINTS),
    "bottom_endpoints": (batch_reports.bottom_endpoints, batch_reports.DUCKDB_BOTTOM_ENDPOINTS),
    "records_text_export": (export_jobs.records_text_export, export_jobs.DUCKDB_RECORDS_TEXT_EXPORT),
    "statistics_text_export": (export_jobs.statistics_text_export, export_jobs.DUCKDB_STATISTICS_TEXT_EXPORT),
    "records_bulk_export": (export_jobs.records_bulk_export, batch_reports.DUCKDB_PARSE_ACCESS_LINES),
    "sharded_export": (export_jobs.sharded_export, export_jobs.DUCKDB_SHARDED_EXPORT),
    "database_import_report": (export_jobs.access_records_report, export_jobs.DUCKDB_DATABASE_IMPORT_REPORT),
    "nightly_daily_report": (export_jobs.nightly_daily_report, export_jobs.DUCKDB_NIGHTLY_DAILY_REPORT),
    "daily_statistics": (analytics.daily_statistics, analytics.DUCKDB_DAILY_STATISTICS),
    "hourly_traffic": (analytics.hourly_traffic, analytics.DUCKDB_HOURLY_TRAFFIC),
    "status_class_daily": (analytics.status_class_daily, analytics.DUCKDB_STATUS_CLASS_DAILY),
    "error_rate_by_endpoint": (analytics.error_rate_by_endpoint, analytics.DUCKDB_ERROR_RATE_BY_ENDPOINT),
    "top_endpoints_per_day": (analytics.top_endpoints_per_day, analytics.DUCKDB_TOP_ENDPOINTS_PER_DAY),
    "not_found_endpoints": (analytics.not_found_endpoints, analytics.DUCKDB_NOT_FOUND_ENDPOINTS),
    "bandwidth_by_client": (analytics.bandwidth_by_client, analytics.DUCKDB_BANDWIDTH_BY_CLIENT),
    "method_protocol_cube": (analytics.method_protocol_cube, analytics.DUCKDB_METHOD_PROTOCOL_CUBE),
    "endpoint_prefix_rollup": (analytics.endpoint_prefix_rollup, analytics.DUCKDB_ENDPOINT_PREFIX_ROLLUP),
    "distinct_clients_daily": (analytics.distinct_clients_daily, analytics.DUCKDB_DISTINCT_CLIENTS_DAILY),
    "new_clients_daily": (analytics.new_clients_daily, analytics.DUCKDB_NEW_CLIENTS_DAILY),
    "authenticated_user_activity": (analytics.authenticated_user_activity,
                                    analytics.DUCKDB_AUTHENTICATED_USER_ACTIVITY),
    "client_features": (analytics.client_features, analytics.DUCKDB_CLIENT_FEATURES),
    "size_percentiles": (analytics.size_percentiles, analytics.DUCKDB_SIZE_PERCENTILES),
    "server_daily_traffic": (analytics.server_daily_traffic, analytics.DUCKDB_SERVER_DAILY_TRAFFIC),
    "duplicate_records": (analytics.duplicate_records, analytics.DUCKDB_DUPLICATE_RECORDS),
    "client_sessions": (analytics.client_sessions, analytics.DUCKDB_CLIENT_SESSIONS),
    "endpoint_transitions": (analytics.endpoint_transitions, analytics.DUCKDB_ENDPOINT_TRANSITIONS),
    "file_audit": (analytics.file_audit, analytics.DUCKDB_FILE_AUDIT),
    "redelivered_files": (analytics.redelivered_files, analytics.DUCKDB_REDELIVERED_FILES),
    "event_time_window_stats": (analytics.event_time_window_stats, analytics.DUCKDB_EVENT_TIME_WINDOW_STATS),
    "window_assign": (analytics.window_assign, analytics.DUCKDB_WINDOW_ASSIGN),
    "daily_restatement": (analytics.daily_restatement, analytics.DUCKDB_DAILY_RESTATEMENT),
    "visitor_groups": (visitors.visitor_groups, visitors.DUCKDB_VISITOR_GROUPS),
    "endpoint_recommendations": (visitors.endpoint_recommendations, visitors.DUCKDB_ENDPOINT_RECOMMENDATIONS),
    "entry_exit_pages": (visitors.entry_exit_pages, visitors.DUCKDB_ENTRY_EXIT_PAGES),
    "conversion_by_page": (visitors.conversion_by_page, visitors.DUCKDB_CONVERSION_BY_PAGE),
    "concurrent_visits": (visitors.concurrent_visits, visitors.DUCKDB_CONCURRENT_VISITS),
    "client_retention": (visitors.client_retention, visitors.DUCKDB_CLIENT_RETENTION),
    "search_terms": (visitors.search_terms, visitors.DUCKDB_SEARCH_TERMS),
    "broken_link_sources": (visitors.broken_link_sources, visitors.DUCKDB_BROKEN_LINK_SOURCES),
    "late_feed_lines": (feed_reports.late_feed_lines, feed_reports.DUCKDB_LATE_FEED_LINES),
    "arrival_lag_stats": (feed_reports.arrival_lag_stats, feed_reports.DUCKDB_ARRIVAL_LAG_STATS),
    "compare_size_stats": (feed_reports.compare_size_stats, feed_reports.DUCKDB_COMPARE_SIZE_STATS),
    "compare_response_codes": (feed_reports.compare_response_codes, feed_reports.DUCKDB_COMPARE_RESPONSE_CODES),
    "compare_frequent_ips": (feed_reports.compare_frequent_ips, feed_reports.DUCKDB_COMPARE_FREQUENT_IPS),
    "compare_top_endpoints": (feed_reports.compare_top_endpoints, feed_reports.DUCKDB_COMPARE_TOP_ENDPOINTS),
    "window_empty_intervals": (feed_reports.window_empty_intervals, feed_reports.DUCKDB_WINDOW_EMPTY_INTERVALS),
    "running_log_report": (running.running_log_report, feed_reports.DUCKDB_RUNNING_LOG_REPORT),
    "running_bottom_endpoints": (running.running_bottom_endpoints, feed_reports.DUCKDB_RUNNING_BOTTOM_ENDPOINTS),
    "feed_to_table": (ingest.feed_to_table, feed_reports.DUCKDB_FEED_TO_TABLE),
    "window_log_report": (ingest.window_log_report, feed_reports.DUCKDB_WINDOW_LOG_REPORT),
    "traffic_monitor": (ingest.traffic_monitor, feed_reports.DUCKDB_TRAFFIC_MONITOR),
    "line_count": (batch_reports.line_count, batch_reports.DUCKDB_LINE_COUNT),
    "content_size_stats": (batch_reports.content_size_stats, batch_reports.DUCKDB_CONTENT_SIZE_STATS),
    "response_code_counts": (batch_reports.response_code_counts, batch_reports.DUCKDB_RESPONSE_CODE_COUNTS),
    "sql_content_size_stats": (sql_reports.sql_content_size_stats, sql_reports.DUCKDB_SQL_CONTENT_SIZE_STATS),
    "sql_response_code_counts": (sql_reports.sql_response_code_counts, sql_reports.DUCKDB_SQL_RESPONSE_CODE_COUNTS),
    "sql_frequent_ips": (sql_reports.sql_frequent_ips, sql_reports.DUCKDB_SQL_FREQUENT_IPS),
    "sql_top_endpoints": (sql_reports.sql_top_endpoints, sql_reports.DUCKDB_SQL_TOP_ENDPOINTS),
    "window_content_size_stats": (window_reports.window_content_size_stats,
                                  window_reports.DUCKDB_WINDOW_CONTENT_SIZE_STATS),
    "window_response_code_counts": (window_reports.window_response_code_counts,
                                    window_reports.DUCKDB_WINDOW_RESPONSE_CODE_COUNTS),
    "window_top_endpoints": (window_reports.window_top_endpoints, window_reports.DUCKDB_WINDOW_TOP_ENDPOINTS),
    "window_sql_statistics": (window_reports.window_sql_statistics, window_reports.DUCKDB_WINDOW_STATISTICS),
    "running_content_size_stats": (running.running_content_size_stats,
                                   feed_reports.DUCKDB_RUNNING_CONTENT_SIZE_STATS),
    "running_response_code_counts": (running.running_response_code_counts,
                                     feed_reports.DUCKDB_RUNNING_RESPONSE_CODE_COUNTS),
    "running_frequent_ips": (running.running_frequent_ips, feed_reports.DUCKDB_RUNNING_FREQUENT_IPS),
    "running_top_endpoints": (running.running_top_endpoints, feed_reports.DUCKDB_RUNNING_TOP_ENDPOINTS),
}

# The minute detectors find nothing in the smaller sets, so they are checked where they fire.
LARGER = {
    "traffic_spikes": (analytics.traffic_spikes, analytics.DUCKDB_TRAFFIC_SPIKES),
    "error_bursts": (analytics.error_bursts, analytics.DUCKDB_ERROR_BURSTS),
}


def _check(spark, data_dir, job, sql):
    got = spark_rows(job(spark, data_dir))
    expected = duckdb_rows(duckdb_over(data_dir), sql)
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, name):
    job, sql = CASES[name]
    _check(spark, scale_dir("sf0.01"), job, sql)


@pytest.mark.parametrize("name", sorted(LARGER))
def test_larger_scale(spark, name):
    job, sql = LARGER[name]
    got = spark_rows(job(spark, scale_dir("sf0.1")))
    assert len(got) > 0
    _check(spark, scale_dir("sf0.1"), job, sql)

# The odd tables hold nulls, repeated rows and repeated keys.
ODD = ["batch_log_report", "parse_access_lines", "reject_lines", "feed_to_table", "compare_size_stats",
       "compare_frequent_ips", "file_audit", "redelivered_files", "client_sessions", "endpoint_transitions",
       "daily_restatement", "visitor_groups", "endpoint_recommendations", "entry_exit_pages", "search_terms",
       "conversion_by_page", "concurrent_visits", "client_retention",
       "broken_link_sources", "late_feed_lines", "window_empty_intervals", "database_import_report", "running_log_report"]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, name):
    job, sql = CASES[name]
    _check(spark, scale_dir("odd"), job, sql)
