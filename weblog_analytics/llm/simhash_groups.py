"""Near-duplicate groups by SimHash, linked through an inverted index of positional bytes.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it set. Fingerprints that differ in at most two bits agree in at
least six of their eight bytes, at the same positions. The index therefore has
one posting list for every choice of six positions and their bytes: a pair
meets in a list exactly when it reaches that minimum count of shared bytes, and
a list can hold no more than the 65,536 values of the two bytes left open. Pairs
in a list are verified by their differing bits, and each list returns only the
links that hold its groups together. Equal fingerprints are indexed once.

Null texts count as empty; texts without words have fingerprint zero and link
like any other. Repeated rows share a fingerprint and so a group. A group
without any doc_id has a null component_id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.llm.components import connected_components
from weblog_analytics.llm.frames import small_side, stored, text_key, text_or_empty, without, without_repeats
from weblog_analytics.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_PER_STEP = 1 << 16
_PAIRWISE = 512


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, A-Z lower-cased, words split at ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else iter([b" ".join(words)])
    hashes, set_bits = map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.zeros(64, np.int64)
    for done in range(0, count, _PER_STEP):
        step = np.fromiter(hashes, "<u8", min(_PER_STEP, count - done))
        set_bits += np.unpackbits(step.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view("<u8")[0])


def _with_fingerprints(shingle_words: int):
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(fingerprints, "long")


def _links_within(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct ``prints`` (equal but for two bytes) that differ in at most ``max_bits`` bits."""
    if len(prints) <= _PAIRWISE:
        return np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= max_bits, 1))
    free = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << b for b in range(64) if free >> b & 1]
    order = np.argsort(prints)
    ranked, left, right = prints[order], [], []
    for size in range(1, max_bits + 1):
        for flip in combinations(bits, size):
            other = ranked ^ np.uint64(sum(flip))
            at = np.minimum(np.searchsorted(ranked, other), len(ranked) - 1)
            hit = np.flatnonzero((ranked[at] == other) & (ranked < other))
            left.append(order[hit])
            right.append(order[at[hit]])
    return np.concatenate(left), np.concatenate(right)


def _spanning(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The links of a posting list reduced to one from each member to the first of its group."""
    i, j = _links_within(prints, max_bits)
    group = np.arange(len(prints))
    while len(i):
        before = group.copy()
        np.minimum.at(group, i, before[j])
        np.minimum.at(group, j, before[i])
        group = group[group]
        if (group == before).all():
            break
    member = np.flatnonzero(group != np.arange(len(prints)))
    return prints[member], prints[group[member]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (``print``) within ``max_bits`` (at most 2) of each other."""
    if not 0 < max_bits <= 2:
        raise ValueError("the index guarantees six shared bytes for one or two differing bits only")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_spanning(np.asarray(p, np.int64).view(np.uint64), max_bits) for p in batch["prints"]]
            for a, b in found:
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    open_bytes = [255 << 8 * i | 255 << 8 * j for i, j in combinations(range(8), 2)]
    postings = F.explode(F.array(*[
        F.struct(F.lit(n).alias("positions"), F.col("print").bitwiseAND(F.lit(_signed(~mask))).alias("bytes"))
        for n, mask in enumerate(open_bytes)]))
    return (
        prints.select("print", postings.alias("posting"))
        .groupBy("posting.positions", "posting.bytes").agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1).select("prints")
        .mapInPandas(links, "a long, b long").distinct()
    )


def _signed(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, ``text_key``, ``print``, ``component_id`` and whether it is its group's ``first``."""
    fingerprint = _with_fingerprints(shingle_words)
    rows = stored(docs.select("doc_id", text_key().alias("text_key"), fingerprint(text_or_empty()).alias("print")), "simhash-rows")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    prints = stored(rows.groupBy("print").agg(F.min(row).alias("row")), "simhash-prints")
    roots = stored(connected_components(fingerprint_links(prints, max_bits)), "simhash-roots")
    groups = prints.join(small_side(roots), F.col("print") == F.col("node"), "left").select(
        "print", "row", F.coalesce("root", "print").alias("root"))
    firsts = groups.groupBy("root").agg(F.min("row").alias("first_row"))
    of_print = stored(groups.join(firsts, "root").select(F.col("print").alias("grouped"), "first_row"), "simhash-groups")
    return rows.join(small_side(of_print), F.col("print") == F.col("grouped")).select(
        "doc_id", "text_key", "print", F.col("first_row.doc_id").alias("component_id"),
        row.eqNullSafe(F.col("first_row")).alias("first"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each SimHash group: that with the smallest doc_id."""
    marked = stored(simhash_groups(docs, shingle_words, max_bits).select("doc_id", "text_key", "first"), "near-copies")
    others = without(docs, marked.where("NOT first"))
    repeated = marked.where("first").groupBy("doc_id", "text_key").count().where("count > 1")
    return others if repeated.isEmpty() else without_repeats(others)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its SimHash fingerprint and the smallest doc_id reachable over links of two bits or fewer."""
    return simhash_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
