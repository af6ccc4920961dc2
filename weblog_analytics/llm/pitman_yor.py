"""Scoring texts with a hierarchical Pitman-Yor language model counted over the whole corpus.

A word is predicted in the restaurant of its context, the whole word before it;
all context restaurants share one parent for words without context, whose own
base is uniform over the known words and one unknown. How many tables serve a
word in each restaurant is sampled by Gibbs sweeps given the table totals of the
sweep before; predictions are averaged over the last sweeps.

Pairs of a word and its context lie in a square of blocks, a row for each class
of words and a column for each class of contexts, so the pairs of a frequent word
or context are spread over many tasks. What all pairs of a word or of a context
add up to is exchanged once a sweep: each block sends one sum for each of its
words and contexts to the task of their class, and gets the totals back. The pairs of held-out texts lie
there too, with a count of 0, so that every pair a text asks for is found.

Null texts count as empty and hold the end mark only. Documents without a doc_id
are learned from and scored. Repeated rows count, and are scored, each time.
Without training documents every word is unknown. An empty table gives an empty
result.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, sqrt

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import stored, text_or_empty
from weblog_analytics.sources.tables import read_table

SHARD_CHARS = 4_000_000
READ_CHARS = 2_000_000  # of texts tokenized at once
SWEEPS, AVERAGED = 3, 2
END = b"\n"  # no word holds white space
_EXACT_SEATS = 64
_UNIT = 2.0 ** -32  # sums of logarithms travel as whole multiples of this
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_PAIRS = "shard int, words binary, contexts binary, counts binary"
_BLOCKS = "shard int, words binary, contexts binary, cells binary, counts binary"
_SUMS = "shard int, block int, contexts boolean, names binary, counts binary, tables binary"
_TOTALS = "shard int, sweep int, contexts boolean, counts binary, tables binary, top binary, facts array<double>"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``stored``, with the shuffles that led to the table dropped once it is written."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        return stored(df, name)
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)


@dataclass
class Tokens:
    """A batch of texts as numbered words: the batch's vocabulary, and for every token its word, the word before and its text."""

    hashes: np.ndarray
    word: np.ndarray
    context: np.ndarray
    text: np.ndarray


def tokenize(texts: pd.Series) -> Tokens:
    index: dict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    index[END]
    runs = []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        words.append(END)
        runs.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
    index.default_factory = None  # it holds the index, which would outlive this call
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index))
    word = np.concatenate(runs) if runs else np.empty(0, np.int32)
    before = np.concatenate([[0], word[:-1]]).astype(np.int32) if len(word) else word
    return Tokens(hashes, word, before, np.repeat(np.arange(len(runs), dtype=np.int32), [len(r) for r in runs]))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in runs of some ``READ_CHARS``, at most 65,536 of them."""
    for batch in batches:
        ends = batch["text"].str.len().to_numpy(np.int64).cumsum()
        run = np.maximum(ends // READ_CHARS, np.arange(len(batch)) >> 16)
        for begin, end in itertools.pairwise([*np.flatnonzero(np.diff(run, prepend=-1)), len(batch)]):
            yield batch.iloc[begin:end]


def _blocks(hashes: np.ndarray, words: np.ndarray, contexts: np.ndarray, side: int) -> np.ndarray:
    kind = (hashes % np.uint64(side)).astype(np.int32)
    return kind[words] * side + kind[contexts]


def _split(shard: np.ndarray, **columns: np.ndarray) -> dict[str, list]:
    """The columns cut by shard, packed."""
    order = np.argsort(shard, kind="stable")
    found, at = np.unique(shard[order], return_index=True)
    return {"shard": found.astype(np.int32), **{
        c: [p.tobytes() for p in np.split(v[order], at[1:])] if len(found) else [] for c, v in columns.items()}}


def _joined(packs: pd.DataFrame, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(packs[column]), kind)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers compressed with all their lowest bytes first, then all the next ones: small numbers leave long runs of zeros."""
    return _COMPRESSOR.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def unsqueeze(packed: bytes, kind: str) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def squeeze_sorted(values: np.ndarray) -> bytes:
    return squeeze(np.diff(values, prepend=values.dtype.type(0)))


def unsqueeze_sorted(packed: bytes, kind: str) -> np.ndarray:
    return np.cumsum(unsqueeze(packed, kind), dtype=kind)


def vocabulary(docs: DataFrame, side: int) -> DataFrame:
    """How often every word follows every other in the texts that aren't ``held_out``, one row per block.

    A block lists its words and its contexts once. The cells of this table that hold a pair are numbered row by row and
    stored as the gaps between them, with the counts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _pieces(batches):
            t = tokenize(batch["text"])
            learned = ~batch["held_out"].to_numpy(bool)
            keys, counts = np.unique((t.word.astype(np.int64) * len(t.hashes) + t.context) * 2 + learned[t.text], return_counts=True)
            words, contexts = np.divmod(keys >> 1, len(t.hashes))
            yield pd.DataFrame(_split(_blocks(t.hashes, words, contexts, side), words=t.hashes[words], contexts=t.hashes[contexts], counts=counts * (keys & 1)))

    def add(packs: pd.DataFrame) -> pd.DataFrame:
        words, contexts, counts = (_joined(packs, c, k) for c, k in (("words", "<u8"), ("contexts", "<u8"), ("counts", "<i8")))
        order = np.lexsort((contexts, words))
        words, contexts, counts = words[order], contexts[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])]))
        counts = np.add.reduceat(counts, first)
        words, word = np.unique(words[first], return_inverse=True)
        contexts, context = np.unique(contexts[first], return_inverse=True)
        return pd.DataFrame({
            "shard": packs["shard"].iloc[:1], "words": [squeeze_sorted(words)], "contexts": [squeeze_sorted(contexts)],
            "cells": [squeeze_sorted(word * len(contexts) + context)], "counts": [squeeze(counts)]})

    return docs.select("held_out", "text").mapInPandas(count, _PAIRS).groupBy("shard").applyInPandas(add, _BLOCKS)


def _uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Numbers in [0, 1) that depend on nothing but the keys, so that a repeated task draws them again."""
    x = np.uint64(0x9E3779B97F4A7C15)
    for key in keys:
        x = (x ^ np.asarray(key).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
    return ((x * np.uint64(0x94D049BB133111EB)) >> np.uint64(11)) / float(1 << 53)


def _log_seatings(discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: the weight of seating n customers at t tables."""
    weights = np.full((_EXACT_SEATS + 1, _EXACT_SEATS + 1), -np.inf)
    weights[1, 1] = 0
    tables = np.arange(1, _EXACT_SEATS + 1)
    for n in range(1, _EXACT_SEATS):
        with np.errstate(divide="ignore"):
            join = weights[n, 1:] + np.log(np.maximum(n - tables * discount, 0))
        weights[n + 1, 1:] = np.logaddexp(weights[n, :-1], join)
    return weights


def sample_tables(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.ndarray) -> np.ndarray:
    """How many tables serve a dish, given its customers and the weight of opening one, by its exact conditional.

    The first 64 customers are seated exactly. As more come, the odds of each table shrink with the power ``-discount`` of
    their number, and a Poisson number of tables is opened; the exact numbers tend to this as customers grow.
    """
    tables, seatings = np.minimum(customers, 1).astype(float), _log_seatings(discount)
    first = np.minimum(customers, _EXACT_SEATS)
    fewer = (first / np.maximum(customers, 1)) ** discount
    for n in np.unique(first[first > 1]):
        at = np.flatnonzero(first == n)
        weight = np.log(opening[at] * fewer[at])[:, None] * np.arange(1, n + 1) + seatings[n, 1:n + 1]
        chance = np.cumsum(np.exp(weight - weight.max(1, keepdims=True)), 1)
        tables[at] = 1 + (chance < draw[at, None] * chance[:, -1:]).sum(1)
    rest = np.flatnonzero(customers > _EXACT_SEATS)
    rng = np.random.default_rng(np.ascontiguousarray(draw[rest[:8]]).view(np.uint64))  # a repeated task draws the same
    tables[rest] = np.minimum(tables[rest] + rng.poisson(opening[rest] / discount * (1 - fewer[rest])), customers[rest])
    return tables


@dataclass
class PitmanYor:
    """What all restaurants share: sizes, discounts, and the number of tables after every sweep."""

    side: int
    tokens: int = 0
    words: int = 0
    discounts: tuple[float, float] = (0.5, 0.5)  # of the parent and of the contexts
    totals: list[tuple[float, float]] = field(default_factory=list)  # tables of all contexts, and of the parent
    strength: float = 1.0

    def opening(self, sweep: int) -> float:
        """The weight of a new table for any word in the parent."""
        return (self.strength + self.discounts[0] * self.totals[sweep][1]) / (self.words + 1)

    def parent(self, served: np.ndarray, top: np.ndarray, sweep: int) -> np.ndarray:
        """The parent's probability of words with so many customers and tables there."""
        return (served - self.discounts[0] * top + self.opening(sweep)) / (self.strength + self.totals[sweep][0])

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.words + 1)))


class Block:
    """The pairs of one block, and the totals of its words and contexts after the sweeps at hand."""

    def __init__(self, rows: pd.DataFrame, model: PitmanYor):
        self.model = model
        pair = rows[rows["words"].notna()].iloc[0]
        self.words, self.contexts = (unsqueeze_sorted(pair[c], "<u8") for c in ("words", "contexts"))
        self.counts = unsqueeze(pair["counts"], "<i8")
        self.word, self.context = (x.astype(np.int32) for x in np.divmod(unsqueeze_sorted(pair["cells"], "<i8"), len(self.contexts)))
        self.totals = {(int(row["sweep"]), bool(row["contexts_of"]), column): unsqueeze(row[column], "<i8").astype(float)
                       for row in rows[rows["words"].isna()].to_dict("records") for column in ("counts_of", "tables", "top") if row[column]}

    def parents(self, sweep: int) -> np.ndarray:
        return self.model.parent(self.totals[sweep, False, "tables"], self.totals[sweep, False, "top"], sweep)

    def seat(self, sweep: int) -> np.ndarray:
        """The tables of every pair, sampled given the totals of the sweep before."""
        if not sweep:
            return np.minimum(self.counts, 1)
        tables, own = np.minimum(self.counts, 1), self.model.discounts[1]
        more = np.flatnonzero(self.counts > 1)  # a single customer has one table
        opening = (self.model.strength + own * self.totals[sweep - 1, True, "tables"])[self.context[more]] * self.parents(sweep - 1)[self.word[more]]
        draw = _uniform(self.words[self.word[more]], self.contexts[self.context[more]], sweep)
        tables[more] = sample_tables(self.counts[more], opening, own, draw)
        return tables

    def predictions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the averaged sweeps, the parent's probability of each word and the weight each context gives to its
        parent; and what each pair adds to its share of it."""
        sweeps, model = range(SWEEPS + 1 - AVERAGED, SWEEPS + 1), self.model
        customers = model.strength + self.totals[SWEEPS, True, "counts_of"]
        backing = np.array([(model.strength + model.discounts[1] * self.totals[s, True, "tables"]) / customers for s in sweeps])
        own = self.counts - model.discounts[1] * np.mean([self.seat(s) for s in sweeps], 0)
        return np.array([self.parents(s) for s in sweeps]), backing, own / customers[self.context]

    def chances(self) -> np.ndarray:
        """The probability of every pair's word after its context."""
        parents, backing, own = self.predictions()
        return own + sum(p[self.word] * b[self.context] for p, b in zip(parents, backing)) / len(parents)


def _with_totals(pairs: DataFrame, totals: list[DataFrame]) -> DataFrame:
    """The blocks' pairs and the totals sent to them, as rows of one table."""
    rows = pairs
    for t in totals:
        rows = rows.unionByName(t.drop("facts").withColumnsRenamed({"contexts": "contexts_of", "counts": "counts_of"}), allowMissingColumns=True)
    return rows


def fit_pitman_yor(pairs: DataFrame, side: int) -> tuple[PitmanYor, DataFrame]:
    """Runs the sweeps over stored pairs; returns what all restaurants share, and the pairs with the last sweeps' totals."""
    model = PitmanYor(side)
    totals: list[DataFrame] = []
    for sweep in range(SWEEPS + 1):

        def sums(rows: pd.DataFrame) -> pd.DataFrame:
            block, out = Block(rows, model), []
            tables = block.seat(sweep)
            for names, which, of_contexts in ((block.words, block.word, False), (block.contexts, block.context, True)):
                counts, opened = (np.bincount(which, v, len(names)).astype("<i8").tobytes() for v in (block.counts, tables))
                kind = int(names[0] % np.uint64(side))  # all words of a block are of one class, and all contexts
                out.append((2 * kind + of_contexts, rows["shard"].iloc[0], of_contexts, names.tobytes(), counts, opened))
            return pd.DataFrame(out, columns=[c.split()[0] for c in _SUMS.split(", ")])

        def settle(packs: pd.DataFrame) -> pd.DataFrame:
            out = []
            for of_contexts, rows in packs.groupby("contexts"):
                names, which = np.unique(_joined(rows, "names", "<u8"), return_inverse=True)
                counts, tables = (np.bincount(which, _joined(rows, c, "<i8"), len(names)).astype("<i8") for c in ("counts", "tables"))
                top = np.minimum(tables, 1)
                if sweep and not of_contexts:
                    top = sample_tables(tables, np.full(len(names), model.opening(sweep - 1)), model.discounts[0], _uniform(names, sweep, 1)).astype("<i8")
                facts = [] if of_contexts else [counts.sum(), (counts > 0).sum(), tables.sum(), top.sum(), (tables == 1).sum(), (tables == 2).sum()]
                ends = np.cumsum([len(n) // 8 for n in rows["names"]])[:-1]
                for i, (block, at) in enumerate(zip(rows["block"], np.split(which, ends))):
                    # Customers are read after the last sweep only, and the parent's tables only for words.
                    out.append((block, sweep, of_contexts, squeeze(counts[at]) if sweep == SWEEPS else None, squeeze(tables[at]),
                                None if of_contexts else squeeze(top[at].astype("<i8")), None if i else [float(f) for f in facts]))
            return pd.DataFrame(out, columns=[c.split()[0] for c in _TOTALS.split(", ")])

        totals.append(_stored(_with_totals(pairs, totals[-1:]).groupBy("shard").applyInPandas(sums, _SUMS).groupBy("shard").applyInPandas(settle, _TOTALS), f"sweep-{sweep}"))
        tokens, words, tables, top, s1, s2 = totals[-1].where("size(facts) = 6").agg(*[F.coalesce(F.sum(F.col("facts")[i]), F.lit(0.0)) for i in range(6)]).first()
        if not sweep:
            n1, n2 = _pairs_seen(pairs)
            discount = lambda one, two: float(np.clip(one / max(one + 2 * two, 1), 0.1, 0.95))
            model.tokens, model.words, model.discounts = int(tokens), int(words), (discount(s1, s2), discount(n1, n2))
        model.totals.append((tables, top))
    return model, _with_totals(pairs, totals[-AVERAGED - 1:])


def _pairs_seen(pairs: DataFrame) -> tuple[int, int]:
    """How many pairs were seen once, and how many twice."""

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [unsqueeze(c, "<i8") for c in batch["counts"]]
            yield pd.DataFrame({"once": [(c == 1).sum() for c in counts], "twice": [(c == 2).sum() for c in counts]})

    return tuple(pairs.select("counts").mapInPandas(seen, "once long, twice long").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice")]).first())


def held_out() -> Column:
    """Every fifth document by a checksum of its doc_id is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def _pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair."""
    x = (words ^ (contexts >> np.uint64(29)) ^ (contexts * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores all rows with a model of those that aren't held out."""
    chars = docs.select(F.char_length(text_or_empty()).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    side = ceil(sqrt(max(8, chars / SHARD_CHARS)))
    rows = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), held_out().alias("held_out"), text_or_empty().alias("text"))
    model, blocks = fit_pitman_yor(_stored(vocabulary(rows, side), "vocabulary"), side)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), itertools.count()
        for rows in _pieces(batches):
            t, request = tokenize(rows["text"]), (part << 32) + next(number)
            yield pd.DataFrame({
                "shard": [request % side ** 2], "request": [request], "size": [len(rows)],
                "ids": [",".join("" if pd.isna(i) else i for i in rows["doc_id"]).encode()], "held": [np.packbits(rows["held_out"].to_numpy(bool)).tobytes()],
                "lengths": [np.bincount(t.text, minlength=len(rows)).astype("<i8").tobytes()]})
            keys, shard = _pair_keys(t.hashes[t.word], t.hashes[t.context]), _blocks(t.hashes, t.word, t.context, side)
            order = np.argsort(keys)
            order = order[np.argsort(shard[order].astype(np.min_scalar_type(side ** 2)), kind="stable")]
            keys, shard, texts = keys[order], shard[order], t.text[order].astype("<u2")
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            times = np.diff(np.append(first, len(keys))).astype("<u4")
            ends = np.append(np.flatnonzero(np.diff(shard)) + 1, len(shard))
            asked = []
            for begin, end in itertools.pairwise([0, *ends]):
                own = slice(*np.searchsorted(first, (begin, end)))
                asked.append((shard[begin], squeeze_sorted(keys[first[own]]), squeeze(times[own]), squeeze(texts[begin:end])))
            yield pd.DataFrame(asked, columns=["shard", "pairs", "times", "texts"]).assign(request=request, size=len(rows))

    asked = "shard int, request long, size int, ids binary, held binary, lengths binary, pairs binary, times binary, texts binary"
    names_of = [c.split()[0] for c in asked.split(", ")]
    answered = ["request", "size", "ids", "held", "lengths", "texts", "sums"]

    def answer(requests: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows):
            block = Block(rows, model)
            keys = _pair_keys(block.words[block.word], block.contexts[block.context])
            order = np.argsort(keys)
            keys, word = keys[order], block.word[order]
            counts = block.totals[SWEEPS, False, "counts_of"]
            values = np.log10(block.chances())[order], model.base(counts)[word], (counts > 0)[word].astype(float)
        for r in requests.to_dict("records"):
            if r["pairs"] is None:
                out.append({c: r.get(c) for c in answered})
                continue
            at = np.repeat(np.searchsorted(keys, unsqueeze_sorted(r["pairs"], "<u8")), unsqueeze(r["times"], "<u4"))
            text = unsqueeze(r["texts"], "<u2")
            met = np.flatnonzero(np.bincount(text, minlength=r["size"]))
            sums = np.concatenate([np.bincount(text, v[at], r["size"])[met] for v in values])
            out.append({"request": r["request"], "size": r["size"], "texts": squeeze(met.astype("<u2")), "sums": squeeze(np.rint(sums / _UNIT).astype("<i8"))})
        return pd.DataFrame(out, columns=answered)

    def total(answers: pd.DataFrame) -> pd.DataFrame:
        size = int(answers["size"].iloc[0])
        sums = np.zeros((3, size), np.int64)
        for texts, part in zip(answers["texts"], answers["sums"]):
            if part is not None:
                sums[:, unsqueeze(texts, "<u2")] += unsqueeze(part, "<i8").reshape(3, -1)
        score, base, known = sums * _UNIT
        row = answers[answers["ids"].notna()].iloc[0]
        return pd.DataFrame({
            "doc_id": [int(i) if i else None for i in row["ids"].split(b",")],
            "held_out": np.unpackbits(np.frombuffer(row["held"], np.uint8), count=size).astype(bool),
            "n_tokens": np.frombuffer(row["lengths"], "<i8"), "n_known": known.round().astype(np.int64),
            "train_tokens": model.tokens, "base_score": base, "score": score}).astype({"doc_id": "Int64"})

    requests = rows.mapInPandas(lambda it: (d.reindex(columns=names_of).astype({"shard": int}) for d in ask(it)), asked)
    sums = requests.groupBy("shard").cogroup(blocks.groupBy("shard")).applyInPandas(
        answer, "request long, size int, ids binary, held binary, lengths binary, texts binary, sums binary")
    return sums.groupBy("request").applyInPandas(
        total, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under the model, beside that of its words' smoothed frequencies."""
    return score_documents(read_table(spark, data_dir, "documents"))
