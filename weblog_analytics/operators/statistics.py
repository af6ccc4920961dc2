"""The four log statistics, written once and reused by every scope.

The statistics are: response-size totals (count, sum, min, max and a
truncated average), requests per response code, client addresses with more
than a threshold of requests, and the most requested endpoints.

*Aggregating* and *ranking* are kept apart. ``keyed_aggregates`` reads the
records once and produces partial-mergeable rows per (dimension, key); on a
stream or across micro-batches those rows merge with ``merge_keyed``. Ranking
and caps run last, in ``rank_and_cap``. Extra grouping columns (``by``) give
the per-day, per-window and per-scope forms of the same statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ("response_code", "ip_address", "endpoint")

STAT_COLUMNS = ("dimension", "key", "hits", "size_sum", "size_min", "size_max", "size_avg", "rank")
KEYED_MEASURES = ("hits", "size_sum", "size_min", "size_max", "size_n")

# Defaults of the report: addresses strictly above 10 requests, at most 100
# of them, at most 1000 codes (every three-digit code), the top 10 endpoints.
THRESHOLD = 10
IP_CAP = 100
CODE_CAP = 1000
TOP_K = 10


def whole_division(numerator: str, denominator: str) -> Column:
    """Exact integer division truncated toward zero; null when the denominator is 0 or null."""
    return F.when(F.col(denominator) > 0, F.expr(f"`{numerator}` div `{denominator}`"))


def size_measures(size_col: str = "content_size") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("hits"),
        F.sum(size_col).alias("size_sum"),
        F.min(size_col).alias("size_min"),
        F.max(size_col).alias("size_max"),
        F.count(size_col).alias("size_n"),
    ]


def merge_measures() -> list[Column]:
    """Aggregates that combine partial rows of ``size_measures``."""
    return [
        F.sum("hits").alias("hits"),
        F.sum("size_sum").alias("size_sum"),
        F.min("size_min").alias("size_min"),
        F.max("size_max").alias("size_max"),
        F.sum("size_n").alias("size_n"),
    ]


def size_totals(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, sum, min, max and truncated average of content_size (one row when ``by`` is empty)."""
    agg = records.groupBy(*by).agg(*size_measures())
    return agg.select(
        *by, "hits", "size_sum", "size_min", "size_max",
        whole_division("size_sum", "size_n").alias("size_avg"),
    )


def keyed_aggregates(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (by, dimension, key): hits and size measures for 'all', codes, addresses and endpoints.

    One scan and one shuffle: a grouping-sets aggregate with map-side partial
    aggregation, so a hot key (a probe sending a third of the traffic) is
    combined before it is shuffled. The 'all' dimension has key ''.
    """
    by = list(by)
    sets = [list(by)] + [[*by, d] for d in DIMENSIONS]
    agg = records.groupingSets(sets, *by, *DIMENSIONS).agg(
        *size_measures(),
        F.grouping("response_code").alias("_g_code"),
        F.grouping("ip_address").alias("_g_ip"),
        F.grouping("endpoint").alias("_g_endpoint"),
    )
    dimension = (
        F.when(F.col("_g_code") == 0, F.lit("response_code"))
        .when(F.col("_g_ip") == 0, F.lit("ip_address"))
        .when(F.col("_g_endpoint") == 0, F.lit("endpoint"))
        .otherwise(F.lit("all"))
    )
    key = (
        F.when(F.col("_g_code") == 0, F.col("response_code").cast("string"))
        .when(F.col("_g_ip") == 0, F.col("ip_address"))
        .when(F.col("_g_endpoint") == 0, F.col("endpoint"))
        .otherwise(F.lit(""))
    )
    return agg.select(*by, dimension.alias("dimension"), key.alias("key"), *KEYED_MEASURES)


def merge_keyed(keyed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine partial keyed rows (for example from several micro-batches)."""
    return keyed.groupBy(*by, "dimension", "key").agg(*merge_measures())


def _finish(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.select(
        *by, "dimension", "key", "hits", "size_sum", "size_min", "size_max",
        whole_division("size_sum", "size_n").alias("size_avg"), F.col("rank").cast("int"),
    )


def ranked(df: DataFrame, by: Sequence[str], order: Sequence[Column], limit: int | None) -> DataFrame:
    """Number rows within ``by`` by ``order`` from 1 and keep the first ``limit``.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so no task ever sorts a whole large group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w))
    return out.where(F.col("rank") <= limit) if limit is not None else out


def rank_and_cap(
    keyed: DataFrame,
    by: Sequence[str] = (),
    threshold: int = THRESHOLD,
    ip_cap: int = IP_CAP,
    code_cap: int = CODE_CAP,
    top_k: int = TOP_K,
) -> DataFrame:
    """Statistics rows from keyed aggregates: 'all', codes, frequent addresses and top endpoints.

    One window over (by, dimension) ranks every dimension at once; its
    ``rank <= largest cap`` bound becomes a group limit applied before the
    window's shuffle. With no ``by`` columns the 'all' row is guaranteed even
    on empty input by merging in a zero row.
    """
    by = list(by)
    dim = F.col("dimension")
    rank = F.col("rank")
    kept = keyed.where((dim != "ip_address") | (F.col("hits") > threshold))
    order = [F.col("hits").desc(), F.col("key").asc()]
    rows = ranked(kept, [*by, "dimension"], order, max(code_cap, ip_cap, top_k, 1))
    rows = rows.where(
        (dim == "all")
        | ((dim == "response_code") & (rank <= code_cap))
        | ((dim == "ip_address") & (rank <= ip_cap))
        | ((dim == "endpoint") & (rank <= top_k))
    )
    if not by:
        spark = keyed.sparkSession
        zero = spark.range(1).select(
            F.lit("all").alias("dimension"), F.lit("").alias("key"), F.lit(0).cast("bigint").alias("hits"),
            F.lit(None).cast("bigint").alias("size_sum"), F.lit(None).cast("bigint").alias("size_min"),
            F.lit(None).cast("bigint").alias("size_max"), F.lit(0).cast("bigint").alias("size_n"),
            F.lit(1).alias("rank"),
        )
        both = rows.select(zero.columns).unionByName(zero)
        rows = both.groupBy("dimension", "key").agg(
            *[F.max(c).alias(c) for c in (*KEYED_MEASURES, "rank")]
        )
    return _finish(rows, by)


def log_statistics(
    records: DataFrame,
    by: Sequence[str] = (),
    threshold: int = THRESHOLD,
    ip_cap: int = IP_CAP,
    code_cap: int = CODE_CAP,
    top_k: int = TOP_K,
) -> DataFrame:
    """The full statistics table over parsed records (columns ip_address, endpoint, response_code, content_size)."""
    keyed = keyed_aggregates(records, by)
    return rank_and_cap(keyed, by, threshold, ip_cap, code_cap, top_k)


# The statistics table written for DuckDB over a relation ``records`` (and a
# grouping column list ``{by}``, empty or ending in a comma), used by tests as
# an independent statement of the report.
DUCKDB_LOG_STATISTICS = r"""
_keyed AS (
  SELECT {by} 'response_code' AS dimension, CAST(response_code AS VARCHAR) AS key,
         count(*) AS hits, sum(content_size) AS s, min(content_size) AS mn, max(content_size) AS mx,
         count(content_size) AS n
  FROM records GROUP BY ALL
  UNION ALL
  SELECT {by} 'ip_address', ip_address, count(*), sum(content_size), min(content_size),
         max(content_size), count(content_size)
  FROM records GROUP BY ALL
  UNION ALL
  SELECT {by} 'endpoint', endpoint, count(*), sum(content_size), min(content_size),
         max(content_size), count(content_size)
  FROM records GROUP BY ALL),
_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {by} dimension ORDER BY hits DESC, key) AS rank
  FROM _keyed WHERE dimension <> 'ip_address' OR hits > 10),
statistics AS (
  SELECT {by} 'all' AS dimension, '' AS key, CAST(count(*) AS BIGINT) AS hits,
         CAST(sum(content_size) AS BIGINT) AS size_sum, min(content_size) AS size_min,
         max(content_size) AS size_max,
         CAST(CASE WHEN count(content_size) > 0 THEN sum(content_size) // count(content_size) END AS BIGINT) AS size_avg,
         1 AS rank
  FROM records {group_all}
  UNION ALL
  SELECT {by} dimension, key, CAST(hits AS BIGINT), CAST(s AS BIGINT), mn, mx,
         CAST(CASE WHEN n > 0 THEN s // n END AS BIGINT), CAST(rank AS INTEGER)
  FROM _ranked
  WHERE (dimension = 'response_code' AND rank <= 1000)
     OR (dimension = 'ip_address' AND rank <= 100)
     OR (dimension = 'endpoint' AND rank <= 10))
"""
