"""Connected components of a graph held as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("low", "high"))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("least", "high").alias("least"))
    return both.join(least, F.col("high") == F.col("node")).where("low > high").select(
        F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node")
    moved = links.join(least, F.col("high") == F.col("node")).where("low > least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("node", "least")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node that isn't the smallest of its component; ``links`` holds two long columns.

    Each round contracts paths towards the smallest node, so the number of
    rounds grows with the logarithm of the longest path. Links are stored
    after every round and never gathered in one place.
    """
    a, b = links.columns
    links = stored(links.where(f"`{a}` <> `{b}`").select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = _state(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
