"""Windowed and side-by-side statistics of a stream, built from panes.

Windows slide by a few seconds, and a pane is one slide of time: records are
aggregated per (pane, dimension, key), and a window merges its panes.

* Window report: every micro-batch keeps its own pane rows and publishes the
  windows it touches anew.
* Monitor: Spark's state store holds the all-time totals of every key and the
  panes of the last window, and hands over only the keys that changed. A tick
  merges these with the previous tick's snapshot, which holds no more than the
  all-time lists and the last window. Its cost follows the new records, not the
  keys ever seen.

Replaying a micro-batch starts from the same previous rows and replaces the
batch's own folders, so it changes nothing.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import MICROS_PER_SECOND, floor_to_seconds
from weblog_analytics.operators import compare, statistics
from weblog_analytics.operators.windows import pane_windows
from weblog_analytics.streaming.running import keyed_rows

KEYED = ("dimension", "key", *statistics.KEYED_MEASURES)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def pane_keyed(records: DataFrame, time_col: str, pane_s: int) -> DataFrame:
    """Keyed aggregates per pane of ``time_col``."""
    timed = records.where(F.col(time_col).isNotNull())
    with_pane = timed.withColumn("pane", floor_to_seconds(F.col(time_col), pane_s))
    return statistics.keyed_aggregates(with_pane, by=["pane"])


def _with_window_end(df: DataFrame, length_s: int) -> DataFrame:
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_s * MICROS_PER_SECOND))
    return df.withColumn("window_end", end)


def _windows(panes: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Every pane row once for each window that holds it."""
    return panes.select(F.explode(pane_windows(F.col("pane"), length_s, slide_s)).alias("window_start"), *KEYED)


class WindowReport:
    """Statistics per sliding window of a stream's time column, however late a record comes.

    Each batch keeps its own pane rows and publishes the windows it touches
    anew, from the panes of all batches so far; the newest version of a window
    counts.
    """

    def __init__(self, root: str, time_col: str, length_s: int, slide_s: int):
        self.root = root
        self.time_col = time_col
        self.length_s = length_s
        self.slide_s = slide_s

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` step; a replayed batch replaces its own rows."""
        spark = batch.sparkSession
        own = f"{self.root}/panes/batch_id={batch_id}"
        pane_keyed(batch, self.time_col, self.slide_s).select("pane", *KEYED).write.mode("overwrite").parquet(own)
        added = spark.read.parquet(own)
        touched = _windows(added, self.length_s, self.slide_s).select("window_start").distinct()
        first, last = added.agg(F.min("pane"), F.max("pane")).first()
        reach = F.expr(f"INTERVAL {self.length_s} SECONDS")
        panes = spark.read.parquet(f"{self.root}/panes").where(F.col("batch_id") <= batch_id).where(
            F.col("pane").between(F.lit(first) - reach, F.lit(last) + reach))
        again = _windows(panes, self.length_s, self.slide_s).join(touched, "window_start", "left_semi")
        stats = statistics.rank_and_cap(statistics.merge_keyed(again, by=["window_start"]), by=["window_start"])
        _with_window_end(stats, self.length_s).select("window_start", "window_end", *statistics.STAT_COLUMNS).write.mode(
            "overwrite").parquet(f"{self.root}/published/batch_id={batch_id}")

    def result(self, spark: SparkSession) -> DataFrame:
        """The newest version of every window with records."""
        published = _read_or_none(spark, f"{self.root}/published")
        if published is None:
            return spark.createDataFrame([], "window_start timestamp, window_end timestamp, dimension string, "
                                             "key string, hits bigint, size_sum bigint, size_min bigint, "
                                             "size_max bigint, size_avg bigint, rank int")
        newest = published.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
        return published.join(newest, ["window_start", "batch_id"], "left_semi").drop("batch_id")


SCOPES_SCHEMA = ("scope string, dimension string, key string, hits bigint, size_sum bigint, size_min bigint, "
                 "size_max bigint, size_avg bigint, rank int")
PAGE_SCHEMA = "section string, position int, label string, all_time string, last_window string"

# The comparison tables as parts of the page: sections, and columns read from it.
COMPARISONS = {
    "compare_size_stats": (("lines", "sizes"), ("label AS metric", "CAST(all_time AS bigint)", "CAST(last_window AS bigint)")),
    "compare_response_codes": (("response_codes",), ("CAST(label AS int) AS response_code", "CAST(all_time AS bigint)",
                                                     "CAST(last_window AS bigint)")),
    "compare_frequent_ips": (("frequent_ips",), ("position AS rank", "all_time", "last_window")),
    "compare_top_endpoints": (("top_endpoints",), ("position AS rank", "all_time", "last_window")),
}


class Monitor:
    """All-time and last-window statistics of a stream, side by side, from one state.

    Counts never decrease, so a key can enter an all-time list only when it
    changes: the snapshot keeps the listed keys and no others. A tick writes
    the snapshot, and from it the published tables in one job. A few published
    ticks are kept, so that a reader isn't overtaken by the next tick.

    The last window ends after the newest record. With ``live`` it ends after
    the present moment, so that old records leave it although no new ones come.
    """

    PUBLISHED_TICKS = 4

    def __init__(self, root: str, time_col: str = "received_at", length_s: int = 30, slide_s: int = 5, live: bool = False):
        self.root = root
        self.time_col = time_col
        self.length_s = length_s
        self.slide_s = slide_s
        self.live = live

    def totals(self, records: DataFrame) -> DataFrame:
        """Measures per (dimension, key) over all time (``pane`` null) and per pane; in a stream, old panes leave the state."""
        pane = floor_to_seconds(F.col(self.time_col), self.slide_s)
        scopes = F.when(F.col(self.time_col).isNull(), F.array(F.lit(None).cast("timestamp"))).otherwise(
            F.array(F.lit(None).cast("timestamp"), pane))
        keyed = keyed_rows(records.withColumn("panes", scopes), keep=["panes", "content_size"])
        by_pane = keyed.select(F.explode("panes").alias("pane"), "dimension", "key", "content_size")
        return by_pane.withWatermark("pane", f"{self.length_s} seconds").groupBy("pane", "dimension", "key").agg(
            *statistics.size_measures())

    def _snapshot(self, batch_id: int) -> str:
        """Two folders take turns: a batch replaces the snapshot before the previous one."""
        return f"{self.root}/snapshot-{batch_id % 2}"

    def process(self, changed: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` step over the changed rows of ``totals``: merge them into the snapshot, then publish."""
        spark = changed.sparkSession
        rows = changed.select("pane", *KEYED)
        if batch_id > 0:
            rows = rows.unionByName(spark.read.parquet(self._snapshot(batch_id - 1)))
        rows = rows.persist()
        try:
            newest = F.timestamp_micros(F.lit(rows.select(F.unix_micros(F.max("pane"))).first()[0]).cast("bigint"))
            if self.live:
                newest = F.greatest(newest, floor_to_seconds(F.current_timestamp(), self.slide_s))
            start = newest - F.expr(f"INTERVAL {self.length_s - self.slide_s} SECONDS")
            merged = rows.groupBy("pane", "dimension", "key").agg(
                F.max_by(F.struct(*statistics.KEYED_MEASURES), "hits").alias("newest")).select("pane", "dimension", "key", "newest.*")
            all_time = F.col("pane").isNull()
            # The all-time lists have a fixed greatest length. They come back as values: joined as a query over the same
            # rows, they would make Spark compute the stream's state once more instead of using the kept rows.
            top = statistics.rank_and_cap(merged.where(all_time)).select("dimension", "key", F.lit(True).alias("listed")).toArrow()
            listed = F.broadcast(spark.createDataFrame(top))
            kept = merged.join(listed, ["dimension", "key"], "left").where((all_time & F.col("listed")) | (F.col("pane") >= start))
            kept.select("pane", *KEYED).write.mode("overwrite").parquet(self._snapshot(batch_id))
        finally:
            rows.unpersist()
        self._publish(spark.read.parquet(self._snapshot(batch_id)), batch_id)

    def _publish(self, snapshot: DataFrame, batch_id: int) -> None:
        scope = F.when(F.col("pane").isNull(), F.lit(compare.ALL_TIME)).otherwise(F.lit(compare.LAST_WINDOW))
        keyed = statistics.merge_keyed(snapshot.withColumn("scope", scope), by=["scope"])
        scopes = statistics.rank_and_cap(keyed, by=["scope"]).select("scope", *statistics.STAT_COLUMNS).coalesce(1)
        tables = scopes.withColumn("table", F.lit("scopes")).unionByName(
            compare.monitor_page(scopes).withColumn("table", F.lit("page")), allowMissingColumns=True)
        tables.coalesce(1).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id", "table").parquet(
            f"{self.root}/published/turn={batch_id % self.PUBLISHED_TICKS}")

    def latest(self, spark: SparkSession, name: str = "scopes") -> DataFrame:
        """A table of the newest tick: ``scopes``, ``page`` or one of the comparisons."""
        schema = f"{SCOPES_SCHEMA}, {PAGE_SCHEMA}, turn int, batch_id bigint, table string"
        published = spark.read.schema(schema).parquet(f"{self.root}/published")
        newest = max(int(re.search(r"batch_id=(\d+)", file)[1]) for file in published.inputFiles())
        tick = published.where(F.col("batch_id") == newest)
        if name == "scopes":
            return tick.where("table = 'scopes'").select("scope", *statistics.STAT_COLUMNS)
        page = tick.where("table = 'page'").select("section", "position", "label", "all_time", "last_window")
        if name == "page":
            return page
        sections, columns = COMPARISONS[name]
        return page.where(F.col("section").isin(*sections)).selectExpr(*columns)
