"""Log files read as text: every file matching a path or glob, line by line.

Hadoop-compatible paths (local, NFS, HDFS, S3) and glob characters ``*`` and
``?`` are understood by Spark's reader. Large files are read in splits by many
tasks. Lines are numbered from their place in the split and the number of
lines in the file's earlier splits, so no file is ever held in one row. Lines
end at ``\\n`` only; a ``\\r`` before it stays part of the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def placed_lines(text: DataFrame) -> DataFrame:
    """(file_path, split_start, value) of a text source, batch or streaming, read with ``lineSep`` ``\\n``."""
    return text.select(F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.file_block_start").alias("split_start"), "value")


def _in_reading_order(placed: DataFrame) -> DataFrame:
    return placed.withColumn("_at", F.monotonically_increasing_id())


def split_offsets(placed: DataFrame) -> DataFrame:
    """(file_path, split_start, offset): from a line's place in the reading order to its place in the file, for each split."""
    splits = _in_reading_order(placed).groupBy("file_path", "split_start").agg(
        F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    return splits.select("file_path", "split_start", (before - F.col("_first") + 1).alias("offset"))


def numbered_lines(placed: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """(file_path, line_no, value) from the ``placed_lines`` of whole files, in the order they were read.

    Columns added to the placed lines stay. Who has the lines' ``split_offsets`` at hand can pass them.
    """
    offsets = split_offsets(placed) if offsets is None else offsets
    others = [c for c in placed.columns if c not in ("file_path", "split_start")]
    return _in_reading_order(placed).join(offsets, ["file_path", "split_start"]).select(
        "file_path", (F.col("_at") + F.col("offset")).cast("int").alias("line_no"), *others)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (a folder or glob), with its file and 1-based line number."""
    return numbered_lines(placed_lines(spark.read.text(path, lineSep="\n")))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line under ``path`` with its file, unnumbered, in one pass."""
    return placed_lines(spark.read.text(path, lineSep="\n")).drop("split_start")
