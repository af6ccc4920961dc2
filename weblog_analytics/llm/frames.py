"""Shared steps of the corpus jobs: stored intermediate tables, size-checked broadcasts, dropping rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblog_analytics.workspace import run_dir

# A side of at most this many narrow rows (some tens of bytes each) is sent to every executor.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written once to the shared job folder and read back, so lost executors cost no recomputation.

    Readers and writers hold thousands of rows in memory; for rows of some megabytes each, ``rows_at_once`` is the limit.
    """
    path = run_dir(df.sparkSession, name)
    limit = {"parquet.block.row.count.limit": str(rows_at_once)} if rows_at_once else {}
    df.write.options(**limit).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast only when its row count is within the bound."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key() -> Column:
    """A 64-bit hash of a row's text, which with ``doc_id`` names the row."""
    return F.xxhash64(text_or_empty())


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` not named by (``doc_id``, ``text_key``) in the stored table ``dropped``."""
    gone = small_side(dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")))
    same = docs["doc_id"].eqNullSafe(F.col("_gone_id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_gone_key"))
    return docs.join(gone, same, "left_anti")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with one of each set of rows that have the same ``doc_id`` and text."""
    key = "_text_key"
    return docs.withColumn(key, text_key()).dropDuplicates(["doc_id", key]).drop(key)
