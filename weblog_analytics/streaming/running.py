"""Running (all-time) statistics over the feed, kept in Spark's state store.

The counts are streaming aggregations: Spark combines each micro-batch's rows
per key before the state update and keeps the totals in the checkpoint, so a
stopped job resumes with its totals intact.

The ranked lists are kept up to date from the update-mode output, which holds
only the keys that changed in a micro-batch, with their full totals. Counts
never decrease, so a key can enter a top list only when it changes: the new
lists are the old lists merged with the changed keys, re-ranked and capped.
Each trigger therefore costs the changed keys plus the lists, not every key
ever seen. The least requested endpoints are the exception (a key leaves the
bottom when it grows, and any quiet key may take its place), so that job
ranks the complete totals.

Every trigger publishes to a folder per micro-batch; a replayed batch
rewrites its own folder from the previous batch's lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.operators import counts, statistics
from weblog_analytics.streaming import feed as fd
from weblog_analytics.workspace import run_dir


def keyed_rows(records: DataFrame, keep: Sequence[str] = ("content_size",)) -> DataFrame:
    """Each record as four (dimension, key) rows: 'all', its code, its address and its endpoint."""
    pairs = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("").alias("key")),
        F.struct(F.lit("response_code").alias("dimension"), F.col("response_code").cast("string").alias("key")),
        F.struct(F.lit("ip_address").alias("dimension"), F.col("ip_address").alias("key")),
        F.struct(F.lit("endpoint").alias("dimension"), F.col("endpoint").alias("key")),
    )
    return records.select(F.inline(pairs), *keep)


def running_keyed(records: DataFrame) -> DataFrame:
    """All-time keyed aggregates of a record stream (mergeable measures per dimension and key)."""
    return keyed_rows(records).groupBy("dimension", "key").agg(*statistics.size_measures())


def _records(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None,
             dedup_delay: str | None) -> DataFrame:
    stream = fd.feed_stream(spark, feed_path, max_files_per_trigger)
    return fd.feed_records(fd.unique_messages(stream, dedup_delay))


class TopLists:
    """All-time statistics (totals, codes, frequent addresses, top endpoints) maintained per micro-batch."""

    def __init__(self, root: str, published: str = "published", dimension: str | None = None):
        self.root = root
        self.published = published
        self.dimension = dimension

    def _kept(self, batch_id: int) -> str:
        return f"{self.root}/kept/batch_id={batch_id}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` step over update-mode totals of (dimension, key)."""
        spark = batch.sparkSession
        changed = batch.select("dimension", "key", *statistics.KEYED_MEASURES).persist()
        kept = changed
        if batch_id > 0:
            prev = spark.read.parquet(self._kept(batch_id - 1))
            kept = prev.join(changed.select("dimension", "key"), ["dimension", "key"], "left_anti").unionByName(
                changed
            )
        kept = kept.persist()
        stats = statistics.rank_and_cap(kept)
        if self.dimension is not None:
            stats = stats.where(F.col("dimension") == self.dimension)
        stats = stats.persist()
        stats.write.mode("overwrite").parquet(f"{self.root}/{self.published}/batch_id={batch_id}")
        listed = kept.join(stats.select("dimension", "key"), ["dimension", "key"], "left_semi")
        listed.write.mode("overwrite").parquet(self._kept(batch_id))
        for df in (stats, kept, changed):
            df.unpersist()


def publish_per_batch(out_dir: str, transform):
    """A foreachBatch function writing ``transform(batch)`` to ``out_dir/batch_id=<id>``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return publish


def run_running_log_report(
    spark: SparkSession,
    feed_path: str,
    work_dir: str,
    refresh_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    dedup_delay: str | None = None,
):
    """Start the all-time report; each trigger publishes the ranked statistics under ``work_dir/published``."""
    keyed = running_keyed(_records(spark, feed_path, max_files_per_trigger, dedup_delay))
    writer = keyed.writeStream.outputMode("update").foreachBatch(TopLists(work_dir).process)
    return fd.run(writer, f"{work_dir}/checkpoint", refresh_seconds)


def run_running_bottom_endpoints(
    spark: SparkSession,
    feed_path: str,
    work_dir: str,
    k: int = 10,
    refresh_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    dedup_delay: str | None = None,
):
    """Start the least-requested-endpoints job: running counts per endpoint, bottom ``k`` per trigger."""
    per_endpoint = counts.endpoint_counts(_records(spark, feed_path, max_files_per_trigger, dedup_delay))
    writer = per_endpoint.writeStream.outputMode("complete").foreachBatch(
        publish_per_batch(f"{work_dir}/published", lambda b: counts.bottom_endpoints_of_counts(b, k))
    )
    return fd.run(writer, f"{work_dir}/checkpoint", refresh_seconds)


def run_stream_snapshots(
    spark: SparkSession,
    feed_path: str,
    work_dir: str,
    refresh_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a job that hands the current statistics to ``work_dir/snapshots`` on every trigger."""
    keyed = running_keyed(_records(spark, feed_path, max_files_per_trigger, None))
    writer = keyed.writeStream.outputMode("update").foreachBatch(TopLists(work_dir, "snapshots").process)
    return fd.run(writer, f"{work_dir}/checkpoint", refresh_seconds)


def run_watermarked_window_counts(
    spark: SparkSession,
    feed_path: str,
    work_dir: str,
    length: str = "1 minute",
    delay: str = "2 minutes",
    max_files_per_trigger: int | None = None,
):
    """Per-minute request counts by the lines' own time, written once the watermark closes each window.

    Rows whose time is more than ``delay`` behind the newest time seen are
    dropped as too late; the file sink appends each closed window exactly once.
    """
    records = _records(spark, feed_path, max_files_per_trigger, None).where(F.col("event_time").isNotNull())
    counted = (
        records.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", length).alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests")
    )
    writer = counted.writeStream.outputMode("append").format("parquet").option("path", f"{work_dir}/windows")
    return fd.run(writer, f"{work_dir}/checkpoint", None)


def run_running_statistic(
    spark: SparkSession,
    feed_path: str,
    work_dir: str,
    dimension: str,
    refresh_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    dedup_delay: str | None = None,
):
    """Start a running job for one statistic ('all', 'response_code', 'ip_address' or 'endpoint').

    Only that statistic's keys are kept in the state store.
    """
    keyed = keyed_rows(_records(spark, feed_path, max_files_per_trigger, dedup_delay)).where(
        F.col("dimension") == dimension
    )
    totals = keyed.groupBy("dimension", "key").agg(*statistics.size_measures())
    writer = totals.writeStream.outputMode("update").foreachBatch(TopLists(work_dir, dimension=dimension).process)
    return fd.run(writer, f"{work_dir}/checkpoint", refresh_seconds)


def run_running_frequent_ips(
    spark: SparkSession,
    feed_path: str,
    work_dir: str,
    threshold: int = statistics.THRESHOLD,
    refresh_seconds: float | None = None,
    max_files_per_trigger: int | None = None,
    dedup_delay: str | None = None,
):
    """Start the frequent-addresses job.

    Each trigger publishes the totals of the addresses that just got requests
    and are above ``threshold``; an address's highest total is its current one.
    """
    per_address = counts.ip_counts(_records(spark, feed_path, max_files_per_trigger, dedup_delay))
    writer = per_address.writeStream.outputMode("update").foreachBatch(
        publish_per_batch(f"{work_dir}/published", lambda b: b.where(F.col("hits") > threshold))
    )
    return fd.run(writer, f"{work_dir}/checkpoint", refresh_seconds)


def _running_statistic(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    work = run_dir(spark, f"running-{dimension}")
    run_running_statistic(spark, _feed_path(data_dir), work, dimension)
    return fd.latest_batch(spark.read.parquet(f"{work}/published"))


def running_content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and response sizes over the whole feed so far (true all-time extremes)."""
    return _running_statistic(spark, data_dir, "all")


def running_response_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per response code over the whole feed so far; codes stay once seen."""
    return _running_statistic(spark, data_dir, "response_code")


def running_frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All addresses whose running count exceeds 10; the threshold applies to the totals."""
    work = run_dir(spark, "running-frequent-ips")
    run_running_frequent_ips(spark, _feed_path(data_dir), work)
    return spark.read.parquet(f"{work}/published").groupBy("ip_address").agg(F.max("hits").alias("hits"))


def running_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most requested endpoints over the whole feed so far."""
    return _running_statistic(spark, data_dir, "endpoint")


def _feed_path(data_dir: str) -> str:
    return fd.table_stream_path(data_dir, "feed_lines")


def running_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time statistics of the feed, replayed to its end; the last published totals."""
    work = run_dir(spark, "running-log-report")
    run_running_log_report(spark, _feed_path(data_dir), work)
    return fd.latest_batch(spark.read.parquet(f"{work}/published"))


def running_bottom_endpoints(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` least requested endpoints of the feed so far, replayed to its end."""
    work = run_dir(spark, "running-bottom-endpoints")
    run_running_bottom_endpoints(spark, _feed_path(data_dir), work, k)
    return fd.latest_batch(spark.read.parquet(f"{work}/published"))


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot the job handed out, with the micro-batch that produced it."""
    work = run_dir(spark, "stream-snapshots")
    run_stream_snapshots(spark, _feed_path(data_dir), work)
    return spark.read.parquet(f"{work}/snapshots")


def watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed per-minute windows of the feed's own time, as the file sink wrote them."""
    work = run_dir(spark, "watermarked-window-counts")
    run_watermarked_window_counts(spark, _feed_path(data_dir), work)
    return spark.read.parquet(f"{work}/windows")
