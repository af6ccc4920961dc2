"""Response-size percentiles per response code, exact and approximate.

Exact nearest rank: the q-th percentile of n values is the value at sorted
position ceil(q * n). It is read from a histogram of distinct values with a
running count. The running count is a distributed prefix sum: the histogram
is range-partitioned and sorted by (group, value), each partition sums its
own rows, and a small table of per-partition totals gives every partition
its starting offset. No task holds more than one range partition, however
many distinct values one group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblog_analytics.workspace import evaluated_once

QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def running_counts(hist: DataFrame, group: str, value: str, count: str = "_c") -> DataFrame:
    """``hist`` with ``_cum``: the sum of ``count`` over rows of the group with a value up to this row's."""
    ordered = evaluated_once(hist.orderBy(group, value).withColumn("_id", F.monotonically_increasing_id()))
    located = ordered.withColumn("_part", F.shiftright("_id", 33))
    inside = Window.partitionBy("_part", group).orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    local = located.withColumn("_local", F.sum(count).over(inside))
    totals = located.groupBy("_part", group).agg(F.sum(count).alias("_part_total"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", group, F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset")
    )
    return local.join(offsets, ["_part", group]).select(
        *hist.columns, (F.col("_offset") + F.col("_local")).alias("_cum")
    )


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, quantiles: Sequence[tuple[str, float]] = QUANTILES
) -> DataFrame:
    """Per ``group``: n, the nearest-rank quantiles of ``value`` and its maximum."""
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    sizes = hist.groupBy(group).agg(F.sum("_c").alias("_n"), F.max(value).alias("_max"))
    cum = running_counts(hist, group, value).join(sizes, group)
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(q)), F.col(value))).alias(name)
        for name, q in quantiles
    ]
    return cum.groupBy(group).agg(F.max("_n").alias("_n"), *picks, F.max("_max").alias("_max"))


def size_percentiles(records: DataFrame) -> DataFrame:
    p = nearest_rank_percentiles(records, "response_code", "content_size")
    return p.select(
        "response_code", F.col("_n").alias("requests"), "p50", "p90", "p99", F.col("_max").alias("max_size")
    )


def approx_size_percentiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Mergeable quantile sketches per code; rank error about 1/accuracy of the code's count."""
    agg = records.groupBy("response_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("content_size", [q for _, q in QUANTILES], accuracy).alias("_q"),
    )
    return agg.select(
        "response_code", "requests", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)]
    )
