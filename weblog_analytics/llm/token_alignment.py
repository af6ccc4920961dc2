"""Aligns the tokens that two tokenizers give the same texts.

Byte offsets where tokens of both end cut a text into groups. All tokens of a
group are linked across the tokenizers, and a pair of token ids counts the
documents that hold it linked. Most groups are one token each with the same
bytes. Those pairs follow from the first id alone, so they are counted in a
vector as long as its vocabulary. Only the pairs of the other groups are
shuffled, and each once per block of texts instead of once per document.

Null and empty texts have no tokens, nor have texts that a tokenizer doesn't
give back byte for byte. Whole texts are tokenized, word by word: no token of
either tokenizer goes on over a single space between two other characters.
No group does either, so each different word of a block is tokenized and
aligned once, however many texts hold it.
Repeated rows count as documents of their own. More columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import stored
from weblog_analytics.sources.tables import read_table

BLOCK_CHARS = 2_000_000
_BLOCKS_AT_ONCE = 2  # a coded block takes some 10 MB
_ENCODED_CHARS = 100_000
_WORDS_AT_ONCE = 50
_SMALL_GROUP = 256
_CUT = re.compile(r"(?<=\S) (?=\S)")

_LISTS = ["n_a", "n_b", "n_groups", "n_links", "same_doc", "same_a", "same_times", "other_doc", "other_group", "other_times",
          "link_group", "link_pair", "link_times", "pair_a", "pair_b", "pair_docs", "counted_a", "counted_docs"]
_BLOCKS = "block string, doc array<string>, sha array<string>, " + ", ".join(f"{name} array<long>" for name in _LISTS)
_ALIGNED = ("doc string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE (A) and a SentencePiece model (B) with the bytes of their tokens."""

    def __init__(self, byte_bpe: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_bpe)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_model)
        alphabet = _byte_alphabet()
        with open(byte_bpe, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.a_bytes = [b""] * max(self._a.get_vocab_size(), max(vocabulary.values()) + 1)
        for token, at in vocabulary.items():
            self.a_bytes[at] = bytes(alphabet[c] for c in token) if alphabet.keys() >= set(token) else token.encode()
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the piece model has tokens that go on over a space")
        same = {}
        for i in sorted(range(len(pieces)), key=self._b.is_byte):
            if not (self._b.is_control(i) or self._b.is_unknown(i)):
                same.setdefault(self.b_bytes[i], i)
        self.same = np.array([same.get(token, -1) for token in self.a_bytes])
        self.same_text = np.array([f"{a}|{b}" for a, b in enumerate(self.same)], dtype=object)
        self.a_length, self.b_length = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))

    def _byte_level_ids(self, words: list[str], written: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A's ids of the words, each after a space, how many each has, and which words they give back.

        Many words are tokenized as one text, which costs half as much as each by itself.
        """
        apart = np.flatnonzero([word != word.strip() for word in words])
        joined = np.unique(np.concatenate([np.arange(0, len(words), _WORDS_AT_ONCE), apart, apart + 1, [len(words)]]))
        for starts in (joined.tolist(), range(len(words) + 1)):
            lists = [coded.ids for coded in self._a.encode_batch_fast(
                [" " + " ".join(words[i:j]) for i, j in pairwise(starts)], add_special_tokens=False)]
            ids = _flat(lists)
            if b"".join(map(self.a_bytes.__getitem__, ids.tolist())) == b"".join(written):
                ends = np.searchsorted(np.cumsum(self.a_length[ids]), np.cumsum([len(word) for word in written]), "right")
                return ids, np.diff(ends, prepend=0), np.ones(len(words), bool)
        sizes = np.array([len(own) for own in lists])  # the vocabulary lacks some bytes
        return ids, sizes, _given_back(ids, sizes, self.a_bytes, self.a_length, written)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A one word after the other, how many each word has, and the same of B.

        Words that don't come back byte for byte have none.
        """
        parts = [(np.empty(0, np.int64),) * 4]
        runs = np.cumsum([len(word) for word in words]) // _ENCODED_CHARS
        for begin, end in pairwise([*np.flatnonzero(np.diff(runs, prepend=-1)), len(words)]):
            some = words[begin:end]
            written = [b" " + word.encode("utf-8", "surrogatepass") for word in some]
            a, n_a, same = self._byte_level_ids(some, written)
            theirs = self._b.encode(some, num_threads=1)
            b, n_b = _flat(theirs), np.array([len(own) for own in theirs])
            same &= _given_back(b, n_b, self.b_bytes, self.b_length, written)
            parts.append((a[np.repeat(same, n_a)], n_a * same, b[np.repeat(same, n_b)], n_b * same))
        a, n_a, b, n_b = map(np.concatenate, zip(*parts))
        return a, n_a, b, n_b

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both for each text, empty for texts that don't come back byte for byte."""
        words, held, owner = _words(texts)
        a, n_a, b, n_b = self.encode_words(words)
        held, owner = _whole(held, owner, n_a)
        sides = []
        for ids, sizes in ((a, n_a), (b, n_b)):
            member, row = _spread(held, np.cumsum(sizes) - sizes, sizes)
            stops = np.cumsum(np.bincount(owner[row], minlength=len(texts)))
            sides.append([own.tolist() for own in np.split(ids[member], stops[:-1])])
        return sides[0], sides[1]


@lru_cache(maxsize=2)
def _tokenizers(byte_bpe: str, piece_model: str) -> Tokenizers:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizers(byte_bpe, piece_model)


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


def _given_back(ids: np.ndarray, sizes: np.ndarray, token_bytes: list[bytes], lengths: np.ndarray, written: list[bytes]) -> np.ndarray:
    """Which words the tokens give back byte for byte."""
    text = b"".join(map(token_bytes.__getitem__, ids.tolist()))
    at = np.append(0, np.cumsum(lengths[ids]))[np.append(0, np.cumsum(sizes))].tolist()
    return np.fromiter((text[i:j] == word for (i, j), word in zip(pairwise(at), written)), bool, len(written))


def _words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of the texts, and for each word of each text its number and that of its text."""
    numbers: dict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    held = [list(map(numbers.__getitem__, _CUT.split(text))) if text else [] for text in texts]
    return list(numbers), _flat(held), np.repeat(np.arange(len(texts)), [len(own) for own in held])


def _whole(held: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``held`` and ``owner`` without the texts that hold a word without tokens."""
    lost = np.zeros(int(owner.max(initial=-1)) + 1, bool)
    lost[owner[sizes[held] == 0]] = True
    return held[~lost[owner]], owner[~lost[owner]]


def _tally(*keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct combinations of two non-negative columns and how often each occurs."""
    first, second = keys
    width = int(second.max(initial=0)) + 1
    found, times = np.unique(first * width + second, return_counts=True)
    return found // width, found % width, times


def _spread(groups: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each group's members one after the other, and for each the row of ``groups`` it belongs to."""
    row = np.repeat(np.arange(len(groups)), sizes[groups])
    return np.arange(len(row)) - np.repeat(np.cumsum(sizes[groups]) - sizes[groups], sizes[groups]) + starts[groups][row], row


def _irregular(a: np.ndarray, b: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, list[str], list, list]:
    """Numbers equal groups alike; for each number its text, and its id pairs (as a * width + b) with their occurrences."""
    a32, b32 = a.astype(np.int32).tobytes(), b.astype(np.int32).tobytes()
    numbers: dict[tuple[bytes, bytes], int] = {}
    which = [numbers.setdefault((a32[i:j], b32[k:m]), len(numbers)) for i, j, k, m in (4 * bounds).tolist()]
    texts, pairs, times = [], [], []
    for ours, theirs in numbers:
        ours, theirs = np.frombuffer(ours, np.int32), np.frombuffer(theirs, np.int32)
        texts.append(f"{','.join(map(str, ours.tolist()))}|{','.join(map(str, theirs.tolist()))}")
        if len(ours) * len(theirs) <= _SMALL_GROUP:  # may name a pair twice
            (one, many), (other, more) = ((side, np.ones(len(side), np.int64)) for side in (ours, theirs))
        else:
            (one, many), (other, more) = (np.unique(side, return_counts=True) for side in (ours, theirs))
        pairs.append(np.add.outer(one.astype(np.int64) * width, other).ravel())
        times.append(np.multiply.outer(many, more).ravel())
    return np.array(which, np.int64), texts, pairs, times


def _coded_block(block: str, docs: list, texts: list[str], tok: Tokenizers, counted: np.ndarray) -> dict:
    """Everything later steps need of a block of texts; ``counted`` takes in its same-bytes pairs.

    Tokens are aligned in the different words; texts then sum over the words they hold.
    """
    words, held, owner = _words(texts)
    a, n_a, b, n_b = tok.encode_words(words)
    held, owner = _whole(held, owner, n_a)
    a_ends, b_ends = np.cumsum(tok.a_length[a]), np.cumsum(tok.b_length[b])
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_stop, b_stop = np.searchsorted(a_ends, cuts, "right"), np.searchsorted(b_ends, cuts, "right")
    bounds = np.stack([np.append(0, a_stop)[:-1], a_stop, np.append(0, b_stop)[:-1], b_stop], axis=1)
    word = np.repeat(np.arange(len(words)), n_a)[bounds[:, 0]]
    a_size, b_size = bounds[:, 1] - bounds[:, 0], bounds[:, 3] - bounds[:, 2]

    first = a[bounds[:, 0]]
    fast = (a_size == 1) & (b_size == 1) & (tok.same[first] == b[bounds[:, 2]])
    width = len(tok.b_bytes)
    which, texts_of, pairs, times = _irregular(a, b, bounds[~fast], width)
    sizes = np.array([len(p) for p in pairs], np.int64)
    pair_keys, link_pair = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]), return_inverse=True)
    pair_a, pair_b = pair_keys // width, pair_keys % width

    def in_texts(chosen: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
        """The texts and values of the chosen groups, and how often each text has each."""
        many = np.bincount(word[chosen], minlength=len(words))
        member, row = _spread(held, np.cumsum(many) - many, many)
        return _tally(owner[row], value[member])

    same_doc, same_a, same_times = in_texts(fast, first[fast])
    other_doc, other_group, other_times = in_texts(~fast, which)
    member, row = _spread(other_group, np.cumsum(sizes) - sizes, sizes)
    held_doc, held_pair, _ = _tally(other_doc[row], link_pair[member])
    known = tok.same[pair_a] == pair_b
    also = known[held_pair]
    in_docs = _tally(np.append(same_doc, held_doc[also]), np.append(same_a, pair_a[held_pair[also]]))
    counted += np.bincount(in_docs[1], minlength=len(counted))

    groups = np.empty(len(cuts), dtype=object)
    groups[fast] = tok.same_text[first[fast]]
    groups[~fast] = np.array(texts_of, dtype=object)[which] if len(which) else []
    n_groups, n_links = (np.bincount(word, each, len(words)).astype(np.int64) for each in (np.ones(len(word)), a_size * b_size))
    groups = groups.tolist()
    spelled = [";".join(groups[i:j]) for i, j in pairwise([0, *np.cumsum(n_groups).tolist()])]
    stops = np.cumsum(np.bincount(owner, minlength=len(docs))).tolist()
    held_words = held.tolist()
    sha = [hashlib.sha256(";".join(map(spelled.__getitem__, held_words[i:j])).encode()).hexdigest() if j > i else ""
           for i, j in pairwise([0, *stops])]
    per_text = {name: np.bincount(owner, of_word[held], len(docs)).astype(np.int64)
                for name, of_word in {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links}.items()}
    return {
        "block": block, "doc": docs, "sha": sha, **per_text,
        "same_doc": same_doc, "same_a": same_a, "same_times": same_times,
        "other_doc": other_doc, "other_group": other_group, "other_times": other_times,
        "link_group": np.repeat(np.arange(len(sizes)), sizes), "link_pair": link_pair,
        "link_times": np.concatenate([np.empty(0, np.int64), *times]),
        "pair_a": pair_a, "pair_b": pair_b, "pair_docs": np.where(known, 0, np.bincount(held_pair, minlength=len(pair_keys))),
        "counted_a": [], "counted_docs": [],
    }


def _blocks(docs: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """One row per block of texts, and one per task with its vector of same-bytes pairs."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tok = _tokenizers(byte_bpe, piece_model)
        task, counted = TaskContext.get().partitionId(), np.zeros(len(tok.a_bytes), np.int64)
        names, texts, size, made = [], [], 0, 0
        for batch in batches:
            for name, text in zip(batch["doc"].tolist(), batch["text"].tolist()):
                names.append(name)
                texts.append(text)
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield pd.DataFrame([_coded_block(f"{task}-{made}", names, texts, tok, counted)])
                    names, texts, size, made = [], [], 0, made + 1
        if names:
            yield pd.DataFrame([_coded_block(f"{task}-{made}", names, texts, tok, counted)])
        held = np.flatnonzero(counted)
        none = {name: [] for name in ["doc", "sha", *_LISTS]}
        yield pd.DataFrame([{"block": None, **none, "counted_a": held, "counted_docs": counted[held]}])

    rows = docs.select(F.col("doc_id").cast("string").alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return stored(rows.mapInPandas(code, _BLOCKS), "token-blocks", rows_at_once=_BLOCKS_AT_ONCE)


def _unrolled(blocks: DataFrame, *columns: str) -> DataFrame:
    return blocks.select("block", F.inline(F.arrays_zip(*columns)))


def token_pairs(blocks: DataFrame, same: np.ndarray) -> DataFrame:
    """(``a``, ``b``, ``docs``, ``same_bytes``): in how many documents each pair of ids is linked.

    ``same`` gives the second id of the pairs with the same bytes.
    """
    fast = _unrolled(blocks, "counted_a", "counted_docs").groupBy(F.col("counted_a").alias("a")).agg(F.sum("counted_docs").alias("docs"))
    twin = blocks.sparkSession.createDataFrame(pd.DataFrame({"a": np.arange(len(same)), "b": same}), "a long, b long")
    others = _unrolled(blocks, "pair_a", "pair_b", "pair_docs").where("pair_docs > 0").groupBy(
        F.col("pair_a").alias("a"), F.col("pair_b").alias("b")).agg(F.sum("pair_docs").alias("docs"))
    return fast.join(F.broadcast(twin), "a").select("a", "b", "docs", F.lit(True).alias("same_bytes")).unionByName(
        others.withColumn("same_bytes", F.lit(False)))


def aligned_documents(docs: DataFrame, byte_bpe: str, piece_model: str) -> tuple[DataFrame, DataFrame]:
    """Per document how its tokens align, and the pairs of token ids with the documents that link them.

    A link is the best of its first id if no other partner of that id is linked in more documents.
    """
    same = _tokenizers(byte_bpe, piece_model).same
    blocks = _blocks(docs, byte_bpe, piece_model)
    pairs = stored(token_pairs(blocks, same), "token-pairs")
    # Two numbers per id of the first vocabulary, however large the corpus is.
    held = pairs.groupBy("a").agg(F.max("docs").alias("best"), F.max(F.when(F.col("same_bytes"), F.col("docs"))).alias("same"))
    best, fast = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    for a, most, of_same in held.collect():
        best[a], fast[a] = most, of_same or 0

    def settle(coded: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if coded.empty:
            return pd.DataFrame({name.split()[0]: [] for name in _ALIGNED.split(", ")})
        row = coded.iloc[0]
        get = {name: np.asarray(row[name], np.int64) for name in _LISTS if name in row}
        size = len(row["doc"])
        a, width = get["pair_a"], int(max(get["pair_b"].max(initial=0), answers["b"].max() if len(answers) else 0)) + 1
        docs_of = fast[a]
        keys, asked = a * width + get["pair_b"], answers["a"].to_numpy(np.int64) * width + answers["b"].to_numpy(np.int64)
        docs_of[np.searchsorted(keys, asked)] = answers["docs"].to_numpy(np.int64)

        def summed(pair_value: np.ndarray, same_value: np.ndarray) -> np.ndarray:
            group = np.zeros(int(get["link_group"].max(initial=-1)) + 1, np.int64)
            np.add.at(group, get["link_group"], get["link_times"] * pair_value[get["link_pair"]])
            total = np.zeros(size, np.int64)
            np.add.at(total, get["same_doc"], get["same_times"] * same_value[get["same_a"]])
            np.add.at(total, get["other_doc"], get["other_times"] * group[get["other_group"]])
            return total

        return pd.DataFrame({
            "doc": row["doc"], **{name: get[name] for name in ("n_a", "n_b", "n_groups", "n_links")},
            "n_best": summed((docs_of == best[a]).astype(np.int64), (fast == best).astype(np.int64)),
            "count_sum": summed(docs_of, fast), "groups_sha256": row["sha"]})

    asked = _unrolled(blocks, "pair_a", "pair_b", "pair_docs").where("pair_docs > 0").select(
        F.col("block").alias("asking"), F.col("pair_a").alias("a"), F.col("pair_b").alias("b"))
    answers = asked.join(pairs, ["a", "b"]).select("asking", "a", "b", "docs")
    coded = blocks.where(F.col("block").isNotNull()).drop("counted_a", "counted_docs", "pair_docs")
    aligned = coded.groupBy("block").cogroup(answers.groupBy("asking")).applyInPandas(settle, _ALIGNED)
    return aligned.withColumn("doc", F.col("doc").cast(docs.schema["doc_id"].dataType)).withColumnRenamed("doc", "doc_id"), pairs


def token_groups(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents under ``data_dir`` as two public tokenizers cut them; their files are in ``tokenizer_dir`` (TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))[0]
