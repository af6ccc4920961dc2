"""Exact de-duplication by an exchange of compressed fingerprints.

Each partition sorts the 40-bit fingerprints of its texts, codes the gaps
between them with Golomb-Rice codes and sends one short message to each owner
of a fingerprint range. An owner answers every message with a bitmap: bit i is
set if fingerprint i also came from elsewhere. Only texts whose fingerprint is
marked are shuffled, to be compared byte by byte; texts without a twin never
leave their partition.

Rows with a null text count as empty texts. Repeated rows (same doc_id and
text) are copies of each other and one of them stays. An empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import small_side, stored, text_key, text_or_empty, without, without_repeats
from weblog_analytics.sources.tables import read_table

FINGERPRINT_BITS = 40
ROWS_PER_PACKET = 2_000_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct non-negative integers as Golomb-Rice coded gaps: count, remainder width, unary part, remainders."""
    if not len(values):
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    width = max(1, int(gaps.mean()).bit_length() - 1)
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    rests = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    head = np.array([len(values), width, ends[-1]], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rests).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    if not coded:
        return np.empty(0, np.int64)
    count, width, length = (int(x) for x in np.frombuffer(coded, "<i8", 3))
    body = np.frombuffer(coded, np.uint8, offset=24)
    cut = (length + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=length))
    rests = np.unpackbits(body[cut:], count=count * width).reshape(count, width).astype(np.int64)
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << width) + (rests << np.arange(width)).sum(1))


def _packets(owners: int):
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def packets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), itertools.count()

        def packed(hashes: np.ndarray) -> pd.DataFrame:
            found, counts = np.unique(hashes, return_counts=True)
            owner = found // span
            cuts = np.searchsorted(owner, np.arange(owners + 1))
            full = np.flatnonzero(np.diff(cuts))
            name = (part << 24) + next(number)
            return pd.DataFrame({
                "packet": np.full(len(full), name, np.int64),
                "owner": full.astype(np.int32),
                "coded": [golomb_encode(found[cuts[o]:cuts[o + 1]] - o * span) for o in full],
                "repeated": [np.packbits(counts[cuts[o]:cuts[o + 1]] > 1).tobytes() for o in full],
            })

        held, rows = [], 0
        for batch in batches:
            held.append(batch["print"].to_numpy())
            rows += len(batch)
            if rows >= ROWS_PER_PACKET:
                yield packed(np.concatenate(held))
                held, rows = [], 0
        if rows:
            yield packed(np.concatenate(held))

    return packets


def _answers(messages: pd.DataFrame) -> pd.DataFrame:
    """For each message of one owner, the bitmap of fingerprints that other messages hold too."""
    sent = [golomb_decode(c) for c in messages["coded"]]
    found, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = found[counts > 1]
    return pd.DataFrame({
        "packet": messages["packet"], "owner": messages["owner"],
        "elsewhere": [np.packbits(np.isin(s, shared, assume_unique=True)).tobytes() for s in sent],
    })


def _marked(owners: int):
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owner, coded, repeated, elsewhere in zip(
                    batch["owner"], batch["coded"], batch["repeated"], batch["elsewhere"], strict=True):
                prints = golomb_decode(coded)
                bits = np.frombuffer(repeated, np.uint8) | np.frombuffer(elsewhere, np.uint8)
                yield pd.DataFrame({"suspect": prints[np.unpackbits(bits, count=len(prints)) == 1] + owner * span})

    return marked


def suspected_prints(docs: DataFrame) -> DataFrame:
    """The distinct fingerprints that more than one row of ``docs`` has (``suspect``)."""
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packets = stored(
        docs.select(_print()).mapInPandas(_packets(owners), "packet long, owner int, coded binary, repeated binary"),
        "fingerprint-packets")
    answers = packets.select("packet", "owner", "coded").groupBy("owner").applyInPandas(
        _answers, "packet long, owner int, elsewhere binary")
    return packets.join(answers, ["packet", "owner"]).mapInPandas(_marked(owners), "suspect long").distinct()


def _print():
    return F.shiftrightunsigned(text_key(), 64 - FINGERPRINT_BITS).alias("print")


def copy_classes(docs: DataFrame) -> DataFrame:
    """One row per text that several rows share: ``text_sha256``, ``keep_id`` (largest doc_id), ``group_size``."""
    suspects = small_side(stored(suspected_prints(docs), "suspected-prints"))
    return (
        docs.select("doc_id", text_or_empty().alias("text"), _print())
        .join(suspects, F.col("print") == F.col("suspect"), "left_semi")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the doc_id that stands for its text, its group's size and whether it stays."""
    classes = small_side(stored(copy_classes(docs), "copy-classes"))
    rows = docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"), text_key().alias("text_key"))
    same_row = Window.partitionBy("doc_id", "text_sha256").orderBy("text_key")
    return (
        rows.withColumn("repeat", F.row_number().over(same_row))
        .join(classes, "text_sha256", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            (F.col("group_size").isNull() | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1))).alias("kept"),
            "text_sha256", "text_key", "repeat",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text: that with the largest doc_id."""
    verdicts = stored(exact_copies(docs).where("group_size > 1").select("doc_id", "keep_id", "text_key", "repeat"), "copy-verdicts")
    others = without(docs, verdicts.where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).distinct())
    return others if verdicts.where("repeat > 1").isEmpty() else without_repeats(others)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the copy that stays, the size of its group of equal texts, and the text's SHA-256."""
    return exact_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
