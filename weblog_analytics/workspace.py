"""Where jobs keep their lasting outputs, checkpoints and quarantine tables.

Jobs that write (exports, quarantines, streaming checkpoints) put their files
under the shared folder the cluster names in ``spark.checkpoint.dir``, so a
lost executor or a restarted driver finds them again. Only a local session
without that setting gets a folder of its own, and only then is the setting
filled in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only for a local session without one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running log jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weblog-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def evaluated_once(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint: every later use sees the same rows in the same partitions."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/weblog-runs/{job}-{uuid.uuid4().hex[:12]}"
