"""Where jobs write: the session's checkpoint folder, never a guess on a cluster."""

from __future__ import annotations

from weblog_analytics.workspace import checkpoint_root, run_dir


def test_runs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(root + "/weblog-runs/job-") and second.startswith(root)
    assert first != second
