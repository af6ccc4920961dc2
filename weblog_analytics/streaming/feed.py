"""Streaming sources: the live line feed and folders of arriving log files.

The feed delivers at least once: a message may arrive twice (same ``seq``,
identical row). ``unique_messages`` drops the copies with Spark's streaming
deduplication, whose state lives in the query's checkpoint, so a copy is
dropped even when it arrives after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weblog_analytics.sources import records as rec
from weblog_analytics.sources.tables import FEED_SCHEMA, table_path

FEED_KEEP = ("seq", "received_at", "source")


def table_stream_path(data_dir: str, name: str) -> str:
    """A stream path for a table stored as ``<name>.parquet``, whether a single file or a folder of parts."""
    return table_path(data_dir, name) + "*"


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """The feed as a streaming DataFrame of parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def unique_messages(stream: DataFrame, dedup_delay: str | None = None) -> DataFrame:
    """One row per ``seq``.

    Without ``dedup_delay`` every seq seen stays in the state store, which is
    exact whatever the delivery order. With a delay such as ``"1 hour"``, the
    state is bounded by a watermark on ``received_at``: copies share the
    original's ``received_at``, so they are still dropped, but a message whose
    arrival time is older than the watermark is treated as late.
    """
    if dedup_delay is None:
        return stream.dropDuplicates(["seq"])
    return stream.withWatermark("received_at", dedup_delay).dropDuplicatesWithinWatermark(["seq"])


def feed_records(stream: DataFrame) -> DataFrame:
    """Valid messages parsed into records, with seq, received_at and source."""
    return rec.parse_lines(stream, keep=FEED_KEEP)


def run(writer: DataStreamWriter, checkpoint: str, trigger_seconds: float | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    Without ``trigger_seconds`` it processes everything available now, in one
    or more micro-batches, and returns once done; with it the query keeps
    running on that processing-time trigger and the handle is returned.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def latest_batch(published: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Rows of the newest micro-batch in a folder written per batch."""
    newest = published.select(F.max(batch_col)).scalar()
    return published.where(F.col(batch_col) == newest).drop(batch_col)
