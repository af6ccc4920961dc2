"""Exact top-k search by inner product, pruned block by block.

Vectors are quantised to integers and indexed in cells of some thousand rows. A
cell orders its vectors so that neighbours are alike, cuts them into blocks of
consecutive rows and keeps each block's forward index (its vectors) and the
largest and smallest value of every dimension. For a query, the sum of its terms'
maxima bounds what a block can score; blocks are scored in the order of these
bounds until the next one falls below the k-th best score. Queries travel in
groups, one group meeting one cell at a time, and the best of all cells are merged.

Vectors that are null or hold a null or non-finite component take no part, nor
do rows without an id. Vectors of unequal length are compared as if padded with
zeros. Equal scores rank by id. A repeated row is a candidate each time but a
query once. Scores beyond 64 bits are held at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import stored
from weblog_analytics.sources.tables import read_table

SCALE = 256
CELL_ROWS, BLOCK_ROWS, QUERY_ROWS = 16_384, 128, 2048
_EXACT = float(1 << 53)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Quantised vectors as rows of whole doubles, shorter ones padded with zeros."""
    width = max(map(len, vectors), default=0)
    if all(len(v) == width for v in vectors):
        raw = np.stack([np.asarray(v, float) for v in vectors]) if len(vectors) else np.zeros((0, 0))
    else:
        raw = np.array([np.pad(np.asarray(v, float), (0, width - len(v))) for v in vectors])
    return np.floor(raw * SCALE)


def _alike(rows: np.ndarray, size: int) -> np.ndarray:
    """An order of ``rows`` that halves them along their widest-spread dimension until at most ``size`` are left together."""
    done, open_parts = [], [np.arange(len(rows))]
    while open_parts:
        part = open_parts.pop()
        if len(part) <= size or not rows.shape[1]:
            done.append(part)
            continue
        axis = np.argmax(rows[part].var(0))
        ranked = part[np.argsort(rows[part, axis], kind="stable")]
        half = -(-len(ranked) // (2 * size)) * size
        open_parts += [ranked[half:], ranked[:half]]
    return np.concatenate(done)


def _packs(rows_per_pack: int, ordered: bool):
    def pack(ids: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
        if ordered:
            order = _alike(rows, BLOCK_ROWS)
            ids, rows = ids[order], rows[order]
        kind = "<i2" if np.abs(rows).max(initial=0) < 1 << 15 else "<f8"
        return pd.DataFrame({"ids": [ids.astype("<i8").tobytes()], "width": [rows.shape[1]], "kind": [kind],
                             "vectors": [rows.astype(kind).tobytes()]})

    def packs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            for i in range(0, len(batch), rows_per_pack):
                held.append(batch.iloc[i:i + rows_per_pack])
                count += len(held[-1])
                if count >= rows_per_pack:
                    part = pd.concat(held)
                    yield pack(part["vec_id"].to_numpy(), _matrix(part["embedding"]))
                    held, count = [], 0
        if count:
            part = pd.concat(held)
            yield pack(part["vec_id"].to_numpy(), _matrix(part["embedding"]))

    return packs


def _unpack(row, name: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{name}_ids"], "<i8")
    return ids, np.frombuffer(row[f"{name}_vectors"], row[f"{name}_kind"]).reshape(len(ids), row[f"{name}_width"]).astype(float)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; whole doubles suffice while no sum can pass 2**53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    limit = np.iinfo(np.int64)
    return np.clip(whole(a).dot(whole(b).T), limit.min + 2, limit.max).astype(np.int64)


def best_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
                 block_rows: int = BLOCK_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Each query's ``k`` best rows as (query position, id, score), and how many blocks were scored."""
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, rows))
    cuts = np.arange(0, len(rows), block_rows)
    high, low = np.maximum.reduceat(rows, cuts), np.minimum.reduceat(rows, cuts)
    # Rounding in huge sums may not cut off a block, hence the margin.
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    bounds += np.abs(bounds) * 1e-9 + 0.5
    order = np.argsort(-bounds, axis=1)
    lowest = np.iinfo(np.int64).min + 1
    best = np.full((len(queries), k), lowest)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    filled = np.zeros(len(queries), np.int64)
    active, scored = np.arange(len(queries)), 0
    for turn in range(len(cuts)):
        block = order[active, turn]
        active = active[(filled[active] < k) | (bounds[active, block] >= best[active, -1])]
        if not len(active):
            break
        block = order[active, turn]
        for b in np.unique(block):
            asked = active[block == b]
            part = slice(cuts[b], cuts[b] + block_rows)
            scores, names = _products(queries[asked], rows[part]), np.broadcast_to(ids[part], (len(asked), len(ids[part])))
            own = names == query_ids[asked, None]
            filled[asked] += (~own).sum(1)
            scores = np.hstack([best[asked], np.where(own, lowest, scores)])
            names = np.hstack([best_ids[asked], np.where(own, np.iinfo(np.int64).max, names)])
            rank = np.lexsort((names, -scores), axis=1)[:, :k]
            best[asked], best_ids[asked] = np.take_along_axis(scores, rank, 1), np.take_along_axis(names, rank, 1)
            scored += len(asked)
    query, place = np.nonzero(np.arange(k) < np.minimum(filled, k)[:, None])
    return query, best_ids[query, place], best[query, place], scored


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` that score highest for each row of ``queries`` (both ``vec_id``, ``embedding``)."""
    packed = "ids binary, width int, kind string, vectors binary"

    def pack(df: DataFrame, rows: int, ordered: bool, name: str) -> tuple[DataFrame, int]:
        usable = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
        usable = usable if ordered else usable.dropDuplicates(["vec_id"])
        packs = stored(usable.mapInPandas(_packs(rows, ordered), packed).select(
            F.monotonically_increasing_id().alias(f"{name}_no"), *[F.col(c).alias(f"{name}_{c}") for c in ("ids", "width", "kind", "vectors")]), name)
        return packs, packs.count()

    cells, cell_count = pack(vectors, CELL_ROWS, True, "cell")
    groups, group_count = pack(queries, QUERY_ROWS, False, "group")
    if not cell_count or not group_count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Every query group has to see every cell: both sides are laid out on that grid and meet by its two numbers.
    cell_no = cells.select(F.col("cell_no").alias("cell_key"))
    group_no = groups.select(F.col("group_no").alias("group_key"))
    grid = cell_no.withColumn("all", F.lit(1)).join(group_no.withColumn("all", F.lit(1)), "all").drop("all").repartition(
        cell_count * group_count if cell_count * group_count < 10_000 else 10_000, "cell_key", "group_key")
    meetings = grid.join(cells, F.col("cell_key") == F.col("cell_no")).join(groups, F.col("group_key") == F.col("group_no"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                query_ids, asked = _unpack(row, "group")
                query, found, score, _ = best_in_cell(query_ids, asked, *_unpack(row, "cell"), k)
                yield pd.DataFrame({"query_id": query_ids[query], "vec_id": found, "score": score})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (meetings.mapInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best matches among all embeddings for each whose vec_id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_scores(vectors, vectors.where(F.col("vec_id") % every == 0), k)
