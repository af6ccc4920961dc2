"""Sliding time windows: assignment, per-window size totals and windows left empty.

Windows start at whole multiples of the slide since 1970-01-01 UTC; a window
holds times in [start, start + length). Long windows with short slides (one
hour sliding by a minute) would copy every record length / slide times, so
per-window totals are built from slide-sized panes: records are aggregated
once per pane, and only the small pane table is spread over the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import MICROS_PER_SECOND, floor_to_seconds, seconds_of
from weblog_analytics.operators import statistics
from weblog_analytics.operators.statistics import merge_measures, size_measures, whole_division


def check_window(length: str, slide: str) -> tuple[int, int]:
    """Window length and slide in seconds; the length must be a whole multiple of the slide."""
    length_s, slide_s = seconds_of(length), seconds_of(slide)
    if slide_s <= 0 or length_s % slide_s:
        raise ValueError("the window length must be a positive whole multiple of the slide")
    return length_s, slide_s


def window_assign(records: DataFrame, time_col: str = "event_time", length: str = "30 seconds",
                  slide: str = "10 seconds") -> DataFrame:
    """One row per (record, window covering its time), with ``window_start`` and ``window_end``."""
    check_window(length, slide)
    timed = records.where(F.col(time_col).isNotNull())
    w = F.window(F.col(time_col), length, slide)
    return timed.select("*", w.alias("_w")).select(
        *records.columns, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    )


def pane_windows(pane_start: Column, length_s: int, slide_s: int) -> Column:
    """The starts of the windows that contain a pane (an array of length / slide timestamps)."""
    n = length_s // slide_s
    offsets = F.sequence(F.lit(0), F.lit(n - 1))
    micros = F.unix_micros(pane_start)
    step = F.lit(slide_s * MICROS_PER_SECOND).cast("long")
    return F.transform(offsets, lambda k: F.timestamp_micros(micros - k.cast("long") * step))


def window_size_stats(records: DataFrame, time_col: str = "event_time", length: str = "1 hour",
                      slide: str = "1 minute") -> DataFrame:
    """Per window with records: hits and size sum, min, max and truncated average."""
    length_s, slide_s = check_window(length, slide)
    timed = records.where(F.col(time_col).isNotNull())
    panes = timed.groupBy(floor_to_seconds(F.col(time_col), slide_s).alias("_pane")).agg(*size_measures())
    spread = panes.select(F.explode(pane_windows(F.col("_pane"), length_s, slide_s)).alias("window_start"),
                          "hits", "size_sum", "size_min", "size_max", "size_n")
    merged = spread.groupBy("window_start").agg(*merge_measures())
    return merged.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_s * MICROS_PER_SECOND)).alias("window_end"),
        "hits", "size_sum", "size_min", "size_max", whole_division("size_sum", "size_n").alias("size_avg"),
    )


def empty_windows(records: DataFrame, time_col: str, length: str = "30 seconds",
                  slide: str = "10 seconds") -> DataFrame:
    """Windows between the first and the last record's windows that hold no record (lines = 0).

    The candidate windows are generated with ``spark.range`` across the
    cluster from the two bounds, and the occupied ones removed with an anti
    join against the windows of occupied panes.
    """
    length_s, slide_s = check_window(length, slide)
    spark = records.sparkSession
    step = slide_s * MICROS_PER_SECOND
    panes = (
        records.where(F.col(time_col).isNotNull())
        .select(floor_to_seconds(F.col(time_col), slide_s).alias("_pane"))
        .distinct()
    )
    bounds = panes.agg(
        F.min(F.unix_micros("_pane")).alias("lo"), F.max(F.unix_micros("_pane")).alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, lines bigint")
    first_start = bounds["lo"] - (length_s - slide_s) * MICROS_PER_SECOND
    last_start = bounds["hi"]
    count = (last_start - first_start) // step + 1
    candidates = spark.range(count).select(
        F.timestamp_micros(F.lit(first_start) + F.col("id") * F.lit(step)).alias("window_start")
    )
    occupied = panes.select(F.explode(pane_windows(F.col("_pane"), length_s, slide_s)).alias("window_start"))
    empty = candidates.join(occupied, "window_start", "left_anti")
    return empty.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_s * MICROS_PER_SECOND)).alias("window_end"),
        F.lit(0).cast("bigint").alias("lines"),
    )


def window_statistics(records: DataFrame, time_col: str = "event_time", length: str = "30 seconds",
                      slide: str = "10 seconds") -> DataFrame:
    """The four statistics per sliding window of ``time_col`` (windows with records only).

    Keyed aggregates are built per slide-long pane and then spread over the
    length / slide windows holding each pane, so records are aggregated once
    however much the windows overlap.
    """
    length_s, slide_s = check_window(length, slide)
    timed = records.where(F.col(time_col).isNotNull())
    panes = statistics.keyed_aggregates(
        timed.withColumn("pane", floor_to_seconds(F.col(time_col), slide_s)), by=["pane"]
    )
    spread = panes.select(F.explode(pane_windows(F.col("pane"), length_s, slide_s)).alias("window_start"),
                          "dimension", "key", *statistics.KEYED_MEASURES)
    stats = statistics.rank_and_cap(statistics.merge_keyed(spread, by=["window_start"]), by=["window_start"])
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_s * MICROS_PER_SECOND))
    return stats.select("window_start", end.alias("window_end"), *statistics.STAT_COLUMNS)


def window_frequent_ips(records: DataFrame, time_col: str = "event_time", length: str = "30 seconds",
                        slide: str = "10 seconds", threshold: int = statistics.THRESHOLD) -> DataFrame:
    """Every address with more than ``threshold`` requests inside a window, with its requests there."""
    length_s, slide_s = check_window(length, slide)
    panes = records.where(F.col(time_col).isNotNull()).groupBy(
        floor_to_seconds(F.col(time_col), slide_s).alias("pane"), "ip_address").agg(F.count(F.lit(1)).alias("hits"))
    spread = panes.select(F.explode(pane_windows(F.col("pane"), length_s, slide_s)).alias("window_start"), "ip_address", "hits")
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_s * MICROS_PER_SECOND))
    return spread.groupBy("window_start", "ip_address").agg(F.sum("hits").alias("hits")).where(
        F.col("hits") > threshold).select("window_start", end.alias("window_end"), "ip_address", "hits")
