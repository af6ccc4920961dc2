"""Keyed request counts and their ordered, bounded views.

All of them aggregate with map-side partial aggregation before the shuffle,
so a single hot key costs one partial row per input partition. Top-k and
bottom-k use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of at most k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblog_analytics.operators.statistics import THRESHOLD, TOP_K
from weblog_analytics.workspace import evaluated_once


def counts_by(records: DataFrame, key: str) -> DataFrame:
    """Requests per distinct ``key`` value, as (key, hits)."""
    return records.groupBy(key).agg(F.count(F.lit(1)).alias("hits"))


def ip_counts(records: DataFrame) -> DataFrame:
    return counts_by(records, "ip_address")


def endpoint_counts(records: DataFrame) -> DataFrame:
    return counts_by(records, "endpoint")


def numbered(df: DataFrame, order: list, limit: int | None = None) -> DataFrame:
    """Rows numbered 1.. by ``order``; with ``limit`` only the first ``limit`` rows.

    With a limit, the rows are first cut to ``limit`` by a distributed top-k,
    so the numbering window only ever sees ``limit`` rows.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def frequent_ips(records: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Addresses with strictly more than ``threshold`` requests, ranked by hits then address.

    The kept set is not capped, so the numbering is a distributed global sort
    (range-partitioned), not a single-task window.
    """
    counts = ip_counts(records).where(F.col("hits") > threshold)
    order = [F.col("hits").desc(), F.col("ip_address").asc()]
    return dense_global_rank(counts, order).select("ip_address", "hits", "rank")


def dense_global_rank(df: DataFrame, order: list) -> DataFrame:
    """Number all rows 1..n by a total ``order`` without pulling them into one task.

    The rows are range-partitioned and sorted. Each row's id from
    ``monotonically_increasing_id`` carries its partition in the upper bits and
    its position inside the sorted partition in the lower 33 bits; partition
    row counts (one small row per partition) give each partition's offset.
    The sorted rows are evaluated once, since a second sort may cut the
    partitions elsewhere.
    """
    sorted_df = evaluated_once(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    located = sorted_df.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn("rank", (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_id", "_part", "_pos", "_offset")
    )


def top_endpoints_of_counts(per_endpoint: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most requested endpoints of an (endpoint, hits) table: hits descending, then endpoint."""
    order = [F.col("hits").desc(), F.col("endpoint").asc()]
    return numbered(per_endpoint, order, k).select("rank", "endpoint", "hits")


def bottom_endpoints_of_counts(per_endpoint: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` least requested endpoints of an (endpoint, hits) table: hits ascending, then endpoint."""
    order = [F.col("hits").asc(), F.col("endpoint").asc()]
    return numbered(per_endpoint, order, k).select("rank", "endpoint", "hits")


def top_endpoints(records: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_endpoints_of_counts(endpoint_counts(records), k)


def bottom_endpoints(records: DataFrame, k: int = TOP_K) -> DataFrame:
    return bottom_endpoints_of_counts(endpoint_counts(records), k)
