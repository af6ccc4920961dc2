"""Writing records and results out: text lines, bulk-load formats, shards, databases, published tables.

Every writer runs on the executors (``df.write``); nothing passes through the
driver. Writers that must be checked return a DataFrame read back from what
they wrote.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblog_analytics.functions.grammar import format_line

BULK_FORMATS = ("parquet", "orc", "csv", "json")

# Text options that make csv and json round trips exact: RFC 4180 quoting
# (a quote inside a value is doubled), quoted fields may span lines, null
# written as \N as database bulk loaders expect (so an empty text stays
# empty), and timestamps keep microseconds and their offset.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "nullValue": "\\N",
}
_JSON_OPTIONS = {"timestampFormat": _TIMESTAMP_FORMAT}


def dealt_lines(lines: DataFrame, files: int) -> DataFrame:
    """The lines in compressed packs (``lines``, ``size`` unpacked), dealt out in turn to the numbers of ``files`` files."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId()
        for batch in batches:
            values = batch.column(0).to_pylist()
            packs = [b"\n".join(values[i::files]) for i in range(min(files, len(values)))]
            yield pa.RecordBatch.from_arrays([
                pa.array([(first + i) % files for i in range(len(packs))], pa.int32()),
                pa.array([len(p) for p in packs], pa.int64()),
                pa.array([pa.compress(p, "zstd", asbytes=True) for p in packs], pa.binary()),
            ], ["file", "size", "lines"])

    return lines.select(F.col("value").cast("binary")).mapInArrow(pack, "file int, size long, lines binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, lines in zip(batch.column("size").to_pylist(), batch.column("lines").to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array([pa.decompress(lines, size, "zstd", asbytes=True)], pa.binary())], ["value"])


def export_text(records: DataFrame, out_dir: str, files: int | None = 2) -> None:
    """Records written back as Common Log Format lines into exactly ``files`` text files, or one per task with None.

    One task writes each file and gets all of its lines, so they travel
    compressed. A pack is written at once, as its lines already end as in the file.
    """
    lines = records.select(format_line().alias("value"))
    if files:
        packs = dealt_lines(lines, files).repartitionById(files, "file")
        lines = packs.mapInArrow(_unpacked, "value binary").select(F.col("value").cast("string"))
    lines.write.mode("overwrite").text(out_dir)


def _options(fmt: str) -> dict:
    opts = {"csv": _CSV_OPTIONS, "json": _JSON_OPTIONS}.get(fmt, {})
    return {k: v for k, v in opts.items() if v is not None}


def write_bulk(df: DataFrame, out_dir: str, fmt: str) -> None:
    if fmt not in BULK_FORMATS:
        raise ValueError(f"format must be one of {BULK_FORMATS}")
    df.write.mode("overwrite").format(fmt).options(**_options(fmt)).save(out_dir)


def read_bulk(spark: SparkSession, in_dir: str, fmt: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.format(fmt).options(**_options(fmt))
    if fmt in ("csv", "json"):
        reader = reader.schema(schema)
    return reader.load(in_dir).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _fingerprint_columns(df: DataFrame) -> list:
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.shiftrightunsigned(h, 32)).alias("hi"),
        F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias("lo"),
    ]


def _as_fingerprint(row) -> tuple[int, int]:
    return int(row["n"]), int((row["hi"] or 0) * (1 << 32) + (row["lo"] or 0))


def content_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-free hash sum of every row, computed in one distributed aggregate."""
    return _as_fingerprint(df.agg(*_fingerprint_columns(df)).first())


def export_bulk(df: DataFrame, out_dir: str, fmt: str) -> DataFrame:
    """Write ``df`` in a bulk-load format, read it back with the same schema and check it is unchanged.

    The check compares row counts and order-free hash sums of the source and
    of the written copy, each one distributed aggregate.
    """
    write_bulk(df, out_dir, fmt)
    back = read_bulk(df.sparkSession, out_dir, fmt, df.schema)
    if content_fingerprint(back) != content_fingerprint(df):
        raise RuntimeError(f"the {fmt} export in {out_dir} does not read back to the same rows")
    return back


def export_sharded(df: DataFrame, out_dir: str, shard_col: str = "shard") -> DataFrame:
    """One folder per shard value (null gets its own folder), read back with the shard column.

    ``rebalance`` keeps each shard's rows clustered while letting adaptive
    execution split an oversized shard over several tasks and files.
    """
    df.hint("rebalance", shard_col).write.mode("overwrite").partitionBy(shard_col).parquet(out_dir)
    schema = T.StructType(
        [f for f in df.schema.fields if f.name != shard_col] + [df.schema[shard_col]]
    )
    return df.sparkSession.read.schema(schema).parquet(out_dir).select(*df.columns)


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    connections: int = 4,
    batch_size: int = 1000,
    properties: dict | None = None,
) -> None:
    """Replace a database table's content with ``df``: at most ``connections`` writers, batched inserts.

    ``truncate`` keeps the table definition on a rerun and only replaces rows.
    """
    opts = {
        "url": url,
        "dbtable": table,
        "numPartitions": str(connections),
        "batchsize": str(batch_size),
        "truncate": "true",
        **(properties or {}),
    }
    df.coalesce(connections).write.format("jdbc").options(**opts).mode("overwrite").save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    connections: int = 4,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table, split over ``connections`` range queries on a numeric key when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(connections))
        )
    return reader.load()


def publish_partition(df: DataFrame, table_dir: str, partition_col: str, value: object) -> None:
    """Replace one partition of a parquet table by the rows of ``df``; without rows, the partition is emptied."""
    df.drop(partition_col).write.mode("overwrite").parquet(f"{table_dir}/{partition_col}={value}")
