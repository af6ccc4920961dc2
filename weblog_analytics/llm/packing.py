"""Packing documents into training sequences by best fit, keeping copies and crowded sources apart.

Documents are dealt at random into shards of a bounded size, and every shard
packs its pieces from the longest to the shortest. Open sequences are kept in
order of the room they have left, each with two bitmaps: the duplicate clusters
it holds, and the places its sources have taken. A piece goes to the sequence
with the least sufficient room; if that one holds a copy of it, or has no place
left for its source, the search moves on to the next larger room until a
compatible sequence is found, and opens a new one if there is none.

A document longer than a sequence is cut into whole sequences and a rest, so
every character is packed once. Each piece takes one more place than it has
characters, for the end mark. Null texts count as empty and take one place.
Repeated rows are copies of each other. A null source is a source. An empty
table gives no sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import text_key, text_or_empty
from weblog_analytics.sources.tables import read_table

CAPACITY = 8192
SHARD_ROWS, SHARD_CHARS = 4096, 16_000_000
SCHEMA = ("sequence_id long, length int, doc_ids array<long>, starts array<int>, sources array<string>, texts array<string>")


def best_fit(pieces: Iterable[tuple[int, int, object, object]], capacity: int, source_excess: float = 2.0) -> list[list[int]]:
    """Packs (name, length, source, cluster) pieces; returns the names in each sequence.

    No sequence holds two pieces of one cluster, nor more than ``source_excess``
    times the even share of a source (at least one piece).
    """
    pieces = sorted(pieces, key=lambda p: (-p[1], p[0]))
    total = sum(p[1] for p in pieces)
    per_sequence = len(pieces) / max(1, total / capacity)
    of_source, of_cluster = Counter(p[2] for p in pieces), Counter(p[3] for p in pieces)
    places, first_bit = {}, 0
    for source, count in of_source.items():
        allowed = max(1, ceil(source_excess * per_sequence * count / len(pieces)))
        places[source] = (first_bit, allowed)
        first_bit += allowed
    cluster_bit = {c: 1 << i for i, c in enumerate(c for c, n in of_cluster.items() if n > 1)}
    sequences: list[list[int]] = []
    held: list[list[int]] = []  # source bitmap, cluster bitmap
    rooms: list[tuple[int, int]] = []  # (room left, sequence), ascending
    for name, length, source, cluster in pieces:
        first, allowed = places[source]
        last_place, copy = 1 << (first + allowed - 1), cluster_bit.get(cluster, 0)
        for at in range(bisect_left(rooms, (length, -1)), len(rooms)):
            room, number = rooms[at]
            if not (held[number][0] & last_place or held[number][1] & copy):
                del rooms[at]
                break
        else:
            room, number = capacity, len(sequences)
            sequences.append([])
            held.append([0, 0])
        taken = held[number][0] >> first & ((1 << allowed) - 1)
        held[number][0] |= (taken + 1) << first  # the lowest free place, as places fill from below
        held[number][1] |= copy
        sequences[number].append(name)
        if room > length:
            insort(rooms, (room - length, number))
    return sequences


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, source_excess: float = 2.0,
                   cluster: Column | None = None, seed: int = 3) -> DataFrame:
    """One row per sequence with its pieces in order: doc_ids, where in the document each starts, sources and texts.

    ``cluster`` names the duplicate cluster of a row; by default rows with equal texts are copies.
    """
    size = docs.select(F.char_length(text_or_empty()).alias("chars")).agg(F.count("*"), F.coalesce(F.sum("chars"), F.lit(0))).first()
    shards = max(1, ceil(size[0] / SHARD_ROWS), ceil(size[1] / SHARD_CHARS))
    rows = docs.select(
        F.floor(F.rand(seed) * shards).cast("int").alias("shard"), F.col("doc_id").cast("string"),
        F.col("source").cast("string"), text_or_empty().alias("text"),
        (text_key() if cluster is None else cluster).cast("string").alias("cluster"))
    whole = capacity - 1

    def pack(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        ids, sources, texts = (shard[c].tolist() for c in ("doc_id", "source", "text"))
        cuts = [(row, start) for row, text in enumerate(texts) for start in range(0, max(1, len(text)), whole)]
        sizes = [min(whole, len(texts[row]) - start) + 1 for row, start in cuts]
        clusters = shard["cluster"].tolist()
        # Later parts of one document are no copies of each other, but those of its copies are.
        packed = best_fit(((i, sizes[i], sources[row], (clusters[row], start)) for i, (row, start) in enumerate(cuts)),
                          capacity, source_excess)
        return pd.DataFrame({
            "sequence_id": [(int(key[0]) << 32) + n for n in range(len(packed))],
            "length": [sum(sizes[i] for i in s) for s in packed],
            "doc_ids": [[None if ids[cuts[i][0]] is None else int(ids[cuts[i][0]]) for i in s] for s in packed],
            "starts": [[cuts[i][1] for i in s] for s in packed],
            "sources": [[sources[cuts[i][0]] for i in s] for s in packed],
            "texts": [[texts[cuts[i][0]][cuts[i][1]:cuts[i][1] + whole] for i in s] for s in packed],
        })

    return rows.groupBy("shard").applyInPandas(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 8,192 characters."""
    return pack_documents(read_table(spark, data_dir, "documents"))
