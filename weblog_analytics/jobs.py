"""The ready-made jobs by name, for the command lines."""

from __future__ import annotations

import inspect

from weblog_analytics.plans import (
    analytics,
    batch_reports,
    export_jobs,
    feed_reports,
    learning,
    sql_reports,
    visitors,
    window_reports,
)
from weblog_analytics.streaming import ingest, running


def _public(module) -> dict:
    """Functions of ``module`` shaped as jobs: ``(spark, data_dir, ...) -> DataFrame``."""
    jobs = {}
    for name, fn in vars(module).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            jobs[name] = fn
    return jobs


JOBS = {}
for _module in (batch_reports, sql_reports, window_reports, analytics, visitors, feed_reports, export_jobs, learning,
                running, ingest):
    JOBS.update(_public(_module))

# Jobs that follow a feed or a folder: ``(spark, path, work_dir, refresh_seconds=...)``, by the name of their finite replay.
FOLLOWING = {
    "running_log_report": running.run_running_log_report,
    "running_frequent_ips": running.run_running_frequent_ips,
    "running_bottom_endpoints": running.run_running_bottom_endpoints,
    "stream_snapshots": running.run_stream_snapshots,
    "feed_to_table": ingest.run_feed_to_table,
    "window_log_report": ingest.run_window_log_report,
    "traffic_monitor": ingest.run_traffic_monitor,
    "folder_monitor": ingest.run_folder_monitor,
}
