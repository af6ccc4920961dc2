"""Heavy hitters in one bounded-memory pass (Misra-Gries summaries).

Each partition keeps at most ``k`` counters while it streams its rows: the
rows of an Arrow batch are counted with pandas, added to the counters, and
whenever more than ``k`` counters exist the (k+1)-th largest count is
subtracted from all of them and non-positive ones are dropped. Partition
summaries are summed per value; the partitions' errors add up to the bound below.
Every estimate is at most the true count and at least the true count minus
N / (k + 1), where N is the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblog_analytics.workspace import evaluated_once

SUMMARY_SCHEMA = "item string, hits long"


def _summarise(k: int):
    """The per-partition summary step (nested, so Spark ships it to the workers by value)."""

    def reduce(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        return counts[counts > cut] - cut

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            counts = reduce(counts.add(pdf["item"].value_counts(), fill_value=0).astype("int64"))
        out = pd.DataFrame({"item": counts.index.astype(object), "hits": counts.values.astype("int64")})
        # The partition's row count travels as the row with a null item.
        totals = pd.DataFrame({"item": [None], "hits": [total]})
        yield pd.concat([out, totals], ignore_index=True)

    return summarise


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the rows, with estimated counts.

    Every value with a true count of at least ``share`` x N is reported; a
    value below ``share`` x N / 2 is not (this needs k + 1 >= 2 / share);
    estimates are within N / (k + 1) of the truth.
    """
    if (k + 1) * share < 2:
        raise ValueError("k must be at least 2 / share")
    items = df.select(F.col(column).cast("string").alias("item")).where(F.col("item").isNotNull())
    # The summaries are read twice, for the counts and for N.
    partial = evaluated_once(items.mapInPandas(_summarise(k), SUMMARY_SCHEMA))
    merged = partial.groupBy("item").agg(F.sum("hits").alias("hits"))
    n = partial.where(F.col("item").isNull()).agg(F.coalesce(F.sum("hits"), F.lit(0))).first()[0]
    return merged.where(F.col("item").isNotNull() & (F.col("hits") >= share * n - n / (k + 1))).select(
        F.col("item").alias(column), "hits")
