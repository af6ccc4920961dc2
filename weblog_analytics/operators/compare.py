"""All-time statistics beside those of the last window, as the monitor shows them.

The last window is [E - length, E), where E is the first whole multiple of
the slide (since 1970 UTC) strictly after the newest arrival. Both scopes are
aggregated in one pass: each record is counted for 'all_time' and, when it
falls in the last window, also for 'last_window'. The comparison tables are
then read off the scoped keyed aggregates, which a streaming job can keep as
its state as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import MICROS_PER_SECOND
from weblog_analytics.operators.statistics import (
    IP_CAP,
    THRESHOLD,
    TOP_K,
    keyed_aggregates,
    ranked,
    whole_division,
)

ALL_TIME = "all_time"
LAST_WINDOW = "last_window"


def window_end_after(newest: Column, slide_s: int) -> Column:
    """The first whole multiple of the slide strictly after ``newest``."""
    step = slide_s * MICROS_PER_SECOND
    micros = F.unix_micros(newest)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)) + F.lit(step))


def scoped_records(records: DataFrame, time_col: str = "received_at", length_s: int = 30,
                   slide_s: int = 5) -> DataFrame:
    """Records with a ``scope`` column: every record once as all_time, last-window records again."""
    newest = records.select(F.max(time_col)).scalar()
    end = window_end_after(newest, slide_s)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(length_s * MICROS_PER_SECOND))
    in_last = (F.col(time_col) >= start) & (F.col(time_col) < end)
    scopes = F.when(in_last, F.array(F.lit(ALL_TIME), F.lit(LAST_WINDOW))).otherwise(F.array(F.lit(ALL_TIME)))
    return records.select("*", F.explode(scopes).alias("scope"))


def scoped_keyed(records: DataFrame, time_col: str = "received_at", length_s: int = 30,
                 slide_s: int = 5) -> DataFrame:
    """Keyed aggregates (see ``statistics.keyed_aggregates``) for both scopes."""
    return keyed_aggregates(scoped_records(records, time_col, length_s, slide_s), by=["scope"])


def _pivot(keyed: DataFrame, dimension: str, value: str, key_type: str | None = None) -> DataFrame:
    rows = keyed.where(F.col("dimension") == dimension)
    out = rows.groupBy("key").agg(
        F.max(F.when(F.col("scope") == ALL_TIME, F.col(value))).alias(ALL_TIME),
        F.max(F.when(F.col("scope") == LAST_WINDOW, F.col(value))).alias(LAST_WINDOW),
    )
    return out.withColumn("key", F.col("key").cast(key_type)) if key_type else out


def compare_size_stats(keyed: DataFrame) -> DataFrame:
    """Rows 'lines', 'avg', 'min', 'max' with the all-time and last-window values."""
    totals = keyed.where(F.col("dimension") == "all").select(
        "scope", "hits", whole_division("size_sum", "size_n").alias("avg"),
        F.col("size_min").alias("min"), F.col("size_max").alias("max"),
    )
    metrics = totals.select(
        "scope",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(c).cast("bigint").alias("value"))
            for m, c in (("lines", "hits"), ("avg", "avg"), ("min", "min"), ("max", "max"))
        ])).alias("m"),
    ).select("scope", "m.metric", "m.value")
    names = keyed.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.array(*[F.lit(m) for m in ("lines", "avg", "min", "max")])).alias("metric"))
    pivoted = metrics.groupBy("metric").agg(
        F.max(F.when(F.col("scope") == ALL_TIME, F.col("value"))).alias(ALL_TIME),
        F.max(F.when(F.col("scope") == LAST_WINDOW, F.col("value"))).alias(LAST_WINDOW),
    )
    zero_lines = F.when(F.col("metric") == "lines", F.lit(0).cast("bigint"))
    return names.join(pivoted, "metric", "left").select(
        "metric",
        F.coalesce(F.col(ALL_TIME), zero_lines).alias(ALL_TIME),
        F.coalesce(F.col(LAST_WINDOW), zero_lines).alias(LAST_WINDOW),
    )


def compare_response_codes(keyed: DataFrame) -> DataFrame:
    """Each code seen at all, with its all-time and last-window counts (0 when absent)."""
    p = _pivot(keyed, "response_code", "hits", "int")
    return p.select(
        F.col("key").alias("response_code"),
        F.coalesce(F.col(ALL_TIME), F.lit(0)).cast("bigint").alias(ALL_TIME),
        F.coalesce(F.col(LAST_WINDOW), F.lit(0)).cast("bigint").alias(LAST_WINDOW),
    )


def _paired_rankings(keyed: DataFrame, dimension: str, cap: int, min_hits: int | None) -> DataFrame:
    """Rank both scopes in one window (bounded by a group limit) and pair them by position."""
    rows = keyed.where(F.col("dimension") == dimension)
    if min_hits is not None:
        rows = rows.where(F.col("hits") > min_hits)
    order = [F.col("hits").desc(), F.col("key").asc()]
    both = ranked(rows.select("scope", "key", "hits"), ["scope"], order, cap)
    paired = both.groupBy("rank").agg(
        F.max(F.when(F.col("scope") == ALL_TIME, F.col("key"))).alias(ALL_TIME),
        F.max(F.when(F.col("scope") == LAST_WINDOW, F.col("key"))).alias(LAST_WINDOW),
    )
    return paired.where(F.col(ALL_TIME).isNotNull()).select(F.col("rank").cast("int"), ALL_TIME, LAST_WINDOW)


def compare_frequent_ips(keyed: DataFrame, threshold: int = THRESHOLD, cap: int = IP_CAP) -> DataFrame:
    """Both scopes' frequent-address lists paired by position; the all-time list sets the length."""
    return _paired_rankings(keyed, "ip_address", cap, threshold)


def compare_top_endpoints(keyed: DataFrame, k: int = TOP_K) -> DataFrame:
    """Both scopes' top-k endpoint lists paired by position, names only."""
    return _paired_rankings(keyed, "endpoint", k, None)


def monitor_page(scopes: DataFrame) -> DataFrame:
    """The monitor's page: each scope's statistics beside the other's, as text, by ``section`` and ``position``.

    ``scopes`` are the ranked statistics of both scopes. Response codes are
    matched by code, the two lists by position; the all-time lists set the
    lengths. Missing counts are '0', other missing values null.
    """
    names = scopes.sparkSession.range(1, numPartitions=1)
    at_all = F.col("dimension") == "all"

    def entry(section: str, position: Column, label: Column, value: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), position.cast("int").alias("position"),
                        label.cast("string").alias("label"), value.cast("string").alias("value"))

    def totals(hits: Column, avg: Column, least: Column, greatest: Column) -> Column:
        sizes = (("avg", avg), ("min", least), ("max", greatest))
        return F.array(entry("lines", F.lit(1), F.lit("lines"), hits),
                       *[entry("sizes", F.lit(i + 1), F.lit(name), value) for i, (name, value) in enumerate(sizes)])

    rank, key, none = F.col("rank"), F.col("key"), F.lit(None)
    entries = (
        F.when(at_all, totals(F.col("hits"), F.col("size_avg"), F.col("size_min"), F.col("size_max")))
        .when(F.col("dimension") == "response_code", F.array(entry("response_codes", rank, key, F.col("hits"))))
        .when(F.col("dimension") == "ip_address", F.array(entry("frequent_ips", rank, none, key)))
        .otherwise(F.array(entry("top_endpoints", rank, none, key)))
    )
    always = names.select(F.lit(ALL_TIME).alias("scope"), F.inline(totals(none, none, none, none)))
    rows = scopes.select("scope", F.inline(entries)).unionByName(always)
    in_all = F.col("scope") == ALL_TIME
    paired = rows.groupBy("section", F.coalesce("label", F.col("position").cast("string")).alias("_match")).agg(
        F.max(F.when(in_all, F.col("position"))).alias("position"), F.max("label").alias("label"),
        F.max(F.when(in_all, F.col("value"))).alias(ALL_TIME), F.max(F.when(~in_all, F.col("value"))).alias(LAST_WINDOW))
    zero = F.when(F.col("section").isin("lines", "response_codes"), F.lit("0"))
    return paired.where(F.col("position").isNotNull()).select(
        "section", "position", "label", *[F.coalesce(c, zero).alias(c) for c in (ALL_TIME, LAST_WINDOW)])
