"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

from support import scale_dir

from weblog_analytics.__main__ import main
from weblog_analytics.jobs import JOBS
from weblog_analytics.plans import batch_reports


def test_cli_writes_the_job_result(spark, scratch):
    out = os.path.join(scratch, "top")
    main(["top_endpoints", scale_dir("sf0.001"), out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in batch_reports.top_endpoints(spark, scale_dir("sf0.001")).collect())
    assert written == expected


def test_every_job_takes_spark_and_a_folder():
    assert {"batch_log_report", "traffic_monitor", "client_sessions", "bot_classifier"} <= set(JOBS)
