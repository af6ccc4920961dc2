"""Continuous ingestion and windowed reports: the feed and a landing folder of log files.

Outputs are written per micro-batch into ``batch_id=<n>`` folders, replacing
that folder when a batch is replayed after a failure, so every message and
every line is written exactly once. Invalid lines go to a quarantine table
beside the typed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import seconds_of
from weblog_analytics.operators import statistics
from weblog_analytics.sources import records as rec
from weblog_analytics.sources.records import RECORD_COLUMNS
from weblog_analytics.sources.text import numbered_lines, placed_lines, split_offsets
from weblog_analytics.streaming import feed as fd
from weblog_analytics.streaming.panes import Monitor, WindowReport
from weblog_analytics.workspace import run_dir


def _kept(step):
    """A foreachBatch function keeping the micro-batch for a ``step`` that reads it several times."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            step(batch, batch_id)
        finally:
            batch.unpersist()

    return process


def _split_valid(out_dir: str, quarantine_dir: str, keep: list[str]):
    """A foreachBatch step writing valid rows and rejects of a classified batch, which it reads twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(F.col("reason").isNull()).select(*keep, *RECORD_COLUMNS)
        valid.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        bad = batch.where(F.col("reason").isNotNull()).select(*keep, "reason", "value")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    return write


def run_feed_to_table(spark: SparkSession, feed_path: str, work_dir: str, refresh_seconds: float | None = None,
                      max_files_per_trigger: int | None = None, dedup_delay: str | None = None):
    """Append each new message, once, as a typed row to ``work_dir/table``; rejects to ``work_dir/quarantine``."""
    stream = fd.unique_messages(fd.feed_stream(spark, feed_path, max_files_per_trigger), dedup_delay)
    keep = list(fd.FEED_KEEP)
    classified = rec.classify_lines(stream, keep=[*keep, "value"])
    writer = classified.writeStream.foreachBatch(
        _kept(_split_valid(f"{work_dir}/table", f"{work_dir}/quarantine", keep))
    )
    return fd.run(writer, f"{work_dir}/checkpoint", refresh_seconds)


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of log files arriving under ``landing_dir`` with their place in the file, read in splits."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return placed_lines(reader.text(landing_dir))


def registered_lines(landed: DataFrame, registry: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """The numbered lines of one micro-batch of ``landed_lines``, with their file's registry entry.

    Each file lands in a folder ``file_id=<id>`` named after its registry
    entry (``log_files``), which adds the path and the arrival time
    (``modified_at``). A micro-batch holds files whole, so line numbers are exact.
    Columns added to the landed lines stay.
    """
    numbered = numbered_lines(landed, offsets)
    file_id = F.regexp_extract(F.col("file_path"), r"file_id=(\d+)", 1).cast("long").alias("file_id")
    return numbered.select(file_id, *[c for c in numbered.columns if c != "file_path"]).join(
        registry.select("file_id", "path", "modified_at"), "file_id")


def classified_landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``landed_lines`` parsed as they are read; only lines with a ``reason`` to reject them keep their text."""
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    return rec.classify_lines(lines, keep=["file_path", "split_start", "value"]).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value")))


def _on_registered_lines(step, registry: DataFrame):
    """A foreachBatch function calling ``step`` with the ``registered_lines`` of landed lines, which are read once."""

    def process(landed: DataFrame, batch_id: int) -> None:
        offsets = split_offsets(landed).persist()
        try:
            # With their size known, Spark takes few offsets to the lines instead of shuffling the lines.
            offsets.count()
            step(registered_lines(landed, registry, offsets), batch_id)
        finally:
            offsets.unpersist()

    return _kept(process)


def run_directory_ingest(spark: SparkSession, landing_dir: str, registry: DataFrame, work_dir: str,
                         refresh_seconds: float | None = None, max_files_per_trigger: int | None = None):
    """Stream new files into ``work_dir/table`` (typed rows with path), rejects into ``work_dir/quarantine``."""
    write = _split_valid(f"{work_dir}/table", f"{work_dir}/quarantine", ["file_id", "line_no", "path"])
    lines = classified_landed_lines(spark, landing_dir, max_files_per_trigger)
    return fd.run(lines.writeStream.foreachBatch(_on_registered_lines(write, registry)), f"{work_dir}/checkpoint", refresh_seconds)


def run_directory_stream_report(spark: SparkSession, landing_dir: str, registry: DataFrame, work_dir: str,
                                length: str = "30 seconds", slide: str = "10 seconds",
                                refresh_seconds: float | None = None,
                                max_files_per_trigger: int | None = None) -> WindowReport:
    """Statistics per sliding window of file arrival (``modified_at``), invalid lines quarantined."""
    report = WindowReport(f"{work_dir}/windows", "modified_at", seconds_of(length), seconds_of(slide))

    def step(lines: DataFrame, batch_id: int) -> None:
        bad = lines.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "value")
        bad.write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch_id={batch_id}")
        report.process(lines.where(F.col("reason").isNull()), batch_id)

    lines = classified_landed_lines(spark, landing_dir, max_files_per_trigger).select(
        "file_path", "split_start", "reason", "value", *statistics.DIMENSIONS, "content_size")
    fd.run(lines.writeStream.foreachBatch(_on_registered_lines(step, registry)), f"{work_dir}/checkpoint", refresh_seconds)
    return report


def run_window_log_report(spark: SparkSession, feed_path: str, work_dir: str, length: str = "30 seconds",
                          slide: str = "10 seconds", refresh_seconds: float | None = None,
                          max_files_per_trigger: int | None = None, dedup_delay: str | None = None) -> WindowReport:
    """Statistics per sliding window of arrival time over the feed, each window published once complete."""
    stream = fd.unique_messages(fd.feed_stream(spark, feed_path, max_files_per_trigger), dedup_delay)
    records = fd.feed_records(stream)
    report = WindowReport(f"{work_dir}/windows", "received_at", seconds_of(length), seconds_of(slide))
    fd.run(records.writeStream.foreachBatch(report.process), f"{work_dir}/checkpoint", refresh_seconds)
    return report


def run_traffic_monitor(spark: SparkSession, feed_path: str, work_dir: str, length: str = "30 seconds",
                        slide: str = "5 seconds", refresh_seconds: float | None = None,
                        max_files_per_trigger: int | None = None, dedup_delay: str | None = None) -> Monitor:
    """The monitor: on every tick, all-time and last-window statistics and their comparison tables."""
    stream = fd.unique_messages(fd.feed_stream(spark, feed_path, max_files_per_trigger), dedup_delay)
    records = fd.feed_records(stream)
    monitor = Monitor(f"{work_dir}/monitor", "received_at", seconds_of(length), seconds_of(slide))
    ticks = monitor.totals(records).writeStream.outputMode("update").foreachBatch(monitor.process)
    # De-duplication and old panes have a delay each. Spark takes two watermarks in one query only if all stateful
    # steps share the slower one. The query copies the session's settings when it starts.
    several = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(several)
    spark.conf.set(several, before if dedup_delay is None else "false")
    try:
        fd.run(ticks, f"{work_dir}/checkpoint", refresh_seconds)
    finally:
        spark.conf.set(several, before)
    return monitor


def arriving_records(spark: SparkSession, folder: str, registry: DataFrame | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid lines of log files under ``folder`` as records that arrive with their file, at ``arrived_at``.

    A file arrives at its modification time or, given a ``registry``, at the
    ``modified_at`` of its entry there (see ``registered_lines``).
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("arrived_at"))
    if registry is not None:
        file_id = F.regexp_extract("path", r"file_id=(\d+)", 1).cast("long")
        lines = lines.drop("arrived_at").withColumn("file_id", file_id).join(
            registry.select("file_id", F.col("modified_at").alias("arrived_at")), "file_id")
    return rec.parse_lines(lines, keep=["arrived_at"])


def run_folder_monitor(spark: SparkSession, folder: str, work_dir: str, length: str = "30 seconds",
                       slide: str = "5 seconds", refresh_seconds: float | None = None,
                       max_files_per_trigger: int | None = None, registry: DataFrame | None = None) -> Monitor:
    """Watch a folder of log files and keep the monitor's page current; each file counts once, also over restarts.

    A clock runs beside the files. Its rows count nothing, but every tick has
    news, so the page is published on time when no file arrives, and old files
    leave the last window. Move files into the folder whole: one is read once.
    """
    monitor = Monitor(f"{work_dir}/monitor", "arrived_at", seconds_of(length), seconds_of(slide), live=refresh_seconds is not None)
    records = arriving_records(spark, folder, registry, max_files_per_trigger)
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load().where(F.lit(False))
    ticks = clock.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in records.schema.fields])
    totals = monitor.totals(records.unionByName(ticks))
    fd.run(totals.writeStream.outputMode("update").foreachBatch(monitor.process), f"{work_dir}/checkpoint", refresh_seconds)
    return monitor


def _feed_path(data_dir: str) -> str:
    return fd.table_stream_path(data_dir, "feed_lines")


def feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed request table built from the whole feed, one row per valid message."""
    work = run_dir(spark, "feed-to-table")
    run_feed_to_table(spark, _feed_path(data_dir), work)
    return spark.read.parquet(f"{work}/table").drop("batch_id")


def window_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 30 s window of arrival (sliding by 10 s) the four statistics, after the whole feed."""
    work = run_dir(spark, "window-log-report")
    return run_window_log_report(spark, _feed_path(data_dir), work).result(spark)


def traffic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scopes' statistics as the monitor last published them, after the whole feed."""
    work = run_dir(spark, "traffic-monitor")
    return run_traffic_monitor(spark, _feed_path(data_dir), work).latest(spark)
