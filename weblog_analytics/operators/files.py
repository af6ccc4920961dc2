"""Per-file views of the collection: copies shipped twice, ingestion audits, traffic per server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblog_analytics.functions.timebuckets import utc_day
from weblog_analytics.sources.records import classify_lines

LATE_AFTER_SECONDS = 3600
LINE_CHUNK = 1 << 16


def _line_digest_parts(lines: DataFrame) -> DataFrame:
    """Three independent 32-bit hashes of (line_no, value) per line, as non-negative longs."""
    h64 = F.xxhash64("line_no", "value")
    return lines.select(
        "file_id",
        "line_no",
        "value",
        F.shiftrightunsigned(h64, 32).alias("_h1"),
        h64.bitwiseAND(F.lit(0xFFFFFFFF)).alias("_h2"),
        F.hash("line_no", "value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)).alias("_h3"),
    )


def redelivered_files(log_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files whose lines equal another file's line for line, with the original each copies.

    Files are grouped by a content fingerprint (line count and three
    order-aware hash sums) computed with one aggregate, so no file is ever
    compared with every other. Each candidate copy is then checked line by
    line against its group's original (earliest modified_at, then smallest
    file_id), which keeps the answer exact; only the lines of candidate
    copies and of their originals take part in that comparison.
    """
    digests = _line_digest_parts(lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2"),
        F.sum("_h3").alias("_s3"),
    )
    files = digests.join(log_files.select("file_id", "path", "modified_at"), "file_id")
    group = ["_n", "_s1", "_s2", "_s3"]
    w = Window.partitionBy(*group).orderBy(F.col("modified_at").asc(), F.col("file_id").asc())
    ordered = files.withColumn("_pos", F.row_number().over(w)).withColumn(
        "original_file_id", F.first("file_id").over(w)
    )
    candidates = ordered.where(F.col("_pos") > 1).select("file_id", "original_file_id", "path", "_n")
    copy_lines = lines.select("file_id", "line_no", "value").join(candidates.select("file_id", "original_file_id"), "file_id")
    originals = candidates.select(F.col("original_file_id").alias("file_id")).distinct()
    orig_lines = lines.join(originals, "file_id", "left_semi").select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("value").alias("_orig_value")
    )
    matched = copy_lines.join(orig_lines, ["original_file_id", "line_no"]).where(
        F.col("value") == F.col("_orig_value")
    )
    confirmed = matched.groupBy("file_id").agg(F.count(F.lit(1)).alias("_same"))
    return (
        candidates.join(confirmed, "file_id")
        .where(F.col("_same") == F.col("_n"))
        .select("file_id", "original_file_id", "path")
    )


def _running_max_before(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Adds ``_max_before``: max of ``value`` over rows of the same key with a smaller ``order``.

    Lines are cut into chunks of consecutive line numbers; a window sorts one
    chunk at a time and the chunk maxima are carried forward with a second,
    small window, so even a giant file never sorts in one task.
    """
    chunked = df.withColumn("_chunk", (F.col(order) / LINE_CHUNK).cast("long"))
    wc = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = chunked.withColumn("_inner_max", F.max(value).over(wc))
    chunk_max = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_cmax"))
    wk = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.withColumn("_carry", F.max("_cmax").over(wk)).select(key, "_chunk", "_carry")
    out = inner.join(carried, [key, "_chunk"])
    both = F.greatest(F.col("_inner_max"), F.col("_carry"))
    return out.withColumn("_max_before", both).drop("_chunk", "_inner_max", "_carry")


def file_audit(log_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: lines, valid and rejected, unreadable times, time range and lines flushed late."""
    c = classify_lines(lines, keep=["file_id", "line_no"]).select("file_id", "line_no", "reason", "event_time")
    c = _running_max_before(c, "file_id", "line_no", "event_time")
    valid = F.col("reason").isNull()
    late = valid & F.col("event_time").isNotNull() & (
        F.unix_micros("_max_before") - F.unix_micros("event_time") > LATE_AFTER_SECONDS * 1_000_000
    )
    per_file = c.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("rejected"),
        F.count_if(valid & F.col("event_time").isNull()).alias("unreadable_time"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_if(late).alias("late_lines"),
    )
    zero = F.lit(0).cast("bigint")
    return log_files.select("file_id", "path", "server").join(per_file, "file_id", "left").select(
        "file_id", "path", "server",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lines", "valid", "rejected", "unreadable_time")],
        "first_event", "last_event", F.coalesce(F.col("late_lines"), zero).alias("late_lines"),
    )


def server_daily_traffic(log_files: DataFrame, records: DataFrame) -> DataFrame:
    """Requests and bytes per (server, UTC day), aggregated per file before the join to the file list."""
    per_file_day = (
        records.where(F.col("event_time").isNotNull())
        .groupBy("file_id", utc_day(F.col("event_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
    )
    joined = per_file_day.join(log_files.select("file_id", "server"), "file_id")
    return joined.groupBy("server", "day").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")
    )


def daily_restatement(log_files: DataFrame, lines: DataFrame, records: DataFrame, delay_seconds: int = 21600) -> DataFrame:
    """What each day's nightly report counted, beside what it should count now that all files are in.

    The report of a day ran ``delay_seconds`` after its end and saw every
    file that had come by then, repeated shipments included. The corrected
    figures take each file once, whenever it came. Records are summed up per
    file and day before they meet the list of files.
    """
    per_file_day = (
        records.where(F.col("event_time").isNotNull())
        .groupBy("file_id", utc_day(F.col("event_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("content_size").alias("bytes"))
    )
    copies = redelivered_files(log_files, lines).select("file_id", F.lit(True).alias("copy"))
    report_time = (F.unix_date("day").cast("bigint") + 1) * 86400 + delay_seconds
    seen = F.unix_micros("modified_at") < report_time * 1_000_000
    placed = per_file_day.join(log_files.select("file_id", "modified_at"), "file_id").join(copies, "file_id", "left").select(
        "day", "n", "bytes", seen.alias("seen"), F.col("copy").isNotNull().alias("copy"))

    def total(what: str, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(what))), F.lit(0)).cast("bigint")

    published, once = F.col("seen"), ~F.col("copy")
    return placed.groupBy("day").agg(
        total("n", published).alias("published_requests"),
        total("bytes", published).alias("published_bytes"),
        total("n", once & ~published).alias("late_requests"),
        total("n", ~once & published).alias("copied_requests"),
        total("n", once).alias("corrected_requests"),
        total("bytes", once).alias("corrected_bytes"),
    )


def duplicate_records(records: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Groups of rows equal in every column but the id (nulls equal): smallest id and copy count."""
    others = [c for c in records.columns if c != id_col]
    groups = records.groupBy(*others).agg(
        F.min(id_col).alias("keep_id"), (F.count(F.lit(1)) - 1).alias("copies")
    )
    return groups.where(F.col("copies") > 0).select("keep_id", "copies", "ip_address", "date_time", "endpoint")
