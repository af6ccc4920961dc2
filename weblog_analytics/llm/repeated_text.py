"""Removing long byte strings that occur more than once in a corpus, by suffix sorting.

Every start of a 400-byte string is filed under the smallest hash of the 100-byte
pieces inside that string. Equal strings are filed under equal hashes, whatever
surrounds them, and neighbouring starts mostly share one, so a text is a list of
runs. Runs are first exchanged as hashes: a run without a partner is done, and
runs equal to the byte are known to repeat and travel once. The text of the
others goes to its hash's shard, where the suffixes are sorted in two stages: those
smaller than their successor directly, the rest induced from them bucket by
bucket. Neighbours with a common prefix of 400 bytes are repeats.

A piece common to many different texts would bring all of them to one task. The
starts under such a hash are filed once more, each by a 128-bit hash of its whole
string, and strings that share it are repeats; of those met more than once in a
bucket of texts only one travels.

Equal texts are treated once, with their number. Null texts count as empty;
texts shorter than the length are kept whole. Repeated rows are equal texts. An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import small_side, stored, text_or_empty
from weblog_analytics.sources.tables import read_table

LENGTH, PIECE = 400, 100
SHARD_BYTES = 16_000_000
CROWD = 1000  # different runs under one hash that are still sorted together
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE, _OTHER_BYTE = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_STEP = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE, _STEP + LENGTH + 1), _powers(pow(_BASE, -1, 1 << 64), _STEP + LENGTH + 1)


def window_hashes(data: np.ndarray, size: int, values: np.ndarray = _BYTE) -> np.ndarray:
    """The hash of the ``size`` bytes from every position."""
    terms = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _UP[:len(data)], out=terms[1:])
    hashes = (terms[size:] - terms[:-size]) * _DOWN[:len(data) - size + 1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def filing_hashes(data: np.ndarray, length: int = LENGTH, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a string of ``length``: the smallest hash of its pieces; and the hashes of all pieces."""
    hashes = window_hashes(data, piece)
    least, span, width = hashes, 1, length - piece + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least, hashes


def runs(data: bytes, length: int = LENGTH, piece: int = PIECE) -> Iterator[tuple[int, int, int, bool]]:
    """Runs of neighbouring starts under one hash: hash, first and last start, whether a string may repeat inside the run."""
    whole = np.frombuffer(data, np.uint8)
    for begin in range(0, len(whole) - length + 1, _STEP):
        least, hashes = filing_hashes(whole[begin:begin + _STEP + length - 1], length, piece)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        for h, a, b in zip(least[first].tolist(), first.tolist(), last.tolist()):
            within = b > a and np.count_nonzero(hashes[a:b + length - piece + 1] == h) > 1
            yield h, begin + a, begin + b, within


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(run)) + (starts - np.cumsum(sizes) + sizes)[run], run


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number that sorts like them."""
    values = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        values = (values << np.uint64(8)) | text[i:len(text) - 7 + i]
    return values


def _direct_order(words: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """``suffixes`` sorted by their first ``length`` bytes, eight at a time, only ties going on to the next eight."""
    if not len(suffixes):
        return suffixes
    order = suffixes[np.argsort(words[suffixes], kind="stable")]
    key = words[order]
    group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
    open_at = np.arange(len(order))
    for depth in range(8, length, 8):
        size = np.bincount(group)
        keep = size[group] > 1
        open_at, group = open_at[keep], group[keep]
        if not len(open_at):
            break
        key = words[np.minimum(order[open_at] + depth, len(words) - 1)]
        rank = np.lexsort((key, group))
        order[open_at], key = order[open_at[rank]], key[rank]
        group = np.cumsum(np.concatenate([[0], (group[1:] != group[:-1]) | (key[1:] != key[:-1])]))
    return order


def suffix_order(text: np.ndarray, wanted: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The suffixes marked in ``wanted``, and those needed to place them, in the order of their first ``length`` bytes."""
    text = np.concatenate([text, np.zeros(length + 16, np.uint8)])
    size = len(wanted)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.where(text[:-1] != text[1:], np.arange(len(text) - 1), len(text) - 2)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = text[change] < text[change + 1]
    next_smaller = np.where(smaller, np.arange(len(smaller)), len(smaller) - 1)
    next_smaller = np.minimum.accumulate(next_smaller[::-1])[::-1]
    needed = np.zeros(len(smaller), bool)
    needed[:size] = wanted
    ends = np.flatnonzero(needed[:-1] & ~needed[1:] & ~smaller[:-1])
    more, _ = _ranges(ends + 1, next_smaller[ends] - ends)
    needed[more] = True
    direct = _direct_order(_words_at(text), np.flatnonzero(needed & smaller), length + 8)
    rest = np.flatnonzero(needed & ~smaller)
    rank, placed, out = np.full(len(text), -1), 0, []
    direct_cut = np.searchsorted(text[direct], np.arange(257))
    rest = rest[np.argsort(text[rest], kind="stable")]
    rest_cut = np.searchsorted(text[rest], np.arange(257))

    def place(suffixes: np.ndarray) -> None:
        nonlocal placed
        rank[suffixes] = np.arange(placed, placed + len(suffixes))
        placed += len(suffixes)
        out.append(suffixes)

    for byte in range(256):
        larger = rest[rest_cut[byte]:rest_cut[byte + 1]]
        # Runs of one byte are placed from their end: each suffix follows the rank of its successor.
        distance = change[larger] - larger
        by_distance = np.lexsort((rank[change[larger] + 1], distance))
        place(larger[by_distance])
        place(direct[direct_cut[byte]:direct_cut[byte + 1]])
    return np.concatenate(out) if out else direct


def repeated_starts(text: np.ndarray, wanted: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Marks the wanted starts whose first ``length`` bytes also start at another wanted place."""
    order = suffix_order(text, wanted, length)
    order = order[order < len(wanted)]
    order = order[wanted[order]]
    words = _words_at(np.concatenate([text, np.zeros(length + 16, np.uint8)]))
    same = np.arange(len(order) - 1)  # neighbours whose common prefix reaches the depth
    for depth in [*range(0, length - 8, 8), length - 8]:
        same = same[words[order[same] + depth] == words[order[same + 1] + depth]]
    found = np.zeros(len(wanted), bool)
    found[order[same]] = found[order[same + 1]] = True
    return found


def _cut(shard: np.ndarray, columns: dict[str, np.ndarray], key: str) -> pd.DataFrame:
    order = np.argsort(shard, kind="stable")
    found, at = np.unique(shard[order], return_index=True)
    return pd.DataFrame({key: found.astype(np.int32), **{
        c: [p.tobytes() for p in np.split(v[order], at[1:])] if len(found) else [] for c, v in columns.items()}})


def _joined(frame: pd.DataFrame, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in frame[column] if x is not None), kind)


_RUNS = {"filed": "<u8", "content": "<u8", "id": "<i8", "first": "<i4", "last": "<i4", "state": "u1"}
_ALONE, _SORT, _KNOWN, _KNOWN_SORT, _REFILE, _KNOWN_REFILE = range(6)


def _string_hashes(data: dict[int, bytes], ids: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Text, place and 128-bit hash of every string that starts in one of the runs."""
    found = []
    for i, a, b in zip(ids.tolist(), first.tolist(), last.tolist()):
        text = np.frombuffer(data[i], np.uint8)[a:b + length]
        found.append((window_hashes(text, length), window_hashes(text, length, _OTHER_BYTE)))
    sizes = last.astype(np.int64) - first + 1
    at, run = _ranges(first.astype(np.int64), sizes)
    return {"id": ids[run], "first": at.astype("<i4"), "one": np.concatenate([f[0] for f in found]), "two": np.concatenate([f[1] for f in found])}


def _met_again(c: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The strings in the order of their hashes; which is the first of its kind, and which has others of its kind."""
    order = np.lexsort((c["two"], c["one"]))
    c = {n: v[order] for n, v in c.items()}
    new = np.concatenate([[True], (c["one"][1:] != c["one"][:-1]) | (c["two"][1:] != c["two"][:-1])])
    kind = np.cumsum(new) - 1
    return c, new, np.bincount(kind)[kind] > 1


def repeated_spans(texts: DataFrame, shards: int, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Per bucket of ``texts`` (``id``, ``bucket``, ``text``): ids and ranges of starts that repeat, as packed arrays."""

    def request(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for number, text in zip(batch["id"].tolist(), batch["text"]):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(h, xxhash.xxh64_intdigest(data[a:b + length]), number, a, b, within) for h, a, b, within in runs(data, length)]
            columns = {c: np.array([r[i] for r in rows], kind) for i, (c, kind) in enumerate(_RUNS.items())}
            yield _cut(columns["filed"] % np.uint64(shards), columns, "shard")

    def classify(packs: pd.DataFrame) -> pd.DataFrame:
        c = {name: _joined(packs, name, kind) for name, kind in _RUNS.items()}
        order = np.lexsort((c["id"], c["content"], c["filed"]))
        c = {name: values[order] for name, values in c.items()}
        new_hash = np.concatenate([[True], c["filed"][1:] != c["filed"][:-1]])
        new_text = new_hash | np.concatenate([[True], c["content"][1:] != c["content"][:-1]])
        text_of, hash_of = np.cumsum(new_text) - 1, np.cumsum(new_hash) - 1
        twins = np.bincount(text_of)[text_of] > 1
        different = np.bincount(hash_of, new_text)[hash_of]
        sort = new_text & ((different > 1) | (c["state"] == 1))  # a run of other content under the same hash, or a repeat inside
        refile = sort & (different > crowd)
        c["state"] = np.select([refile & twins, refile, sort & twins, sort, twins], [_KNOWN_REFILE, _REFILE, _KNOWN_SORT, _SORT, _KNOWN], _ALONE).astype(np.uint8)
        keep = c["state"] > 0
        c = {name: values[keep] for name, values in c.items()}
        return _cut(c["id"] % shards, c, "bucket")

    runs_schema = ", ".join(f"{c} binary" for c in _RUNS)
    found = (texts.select("id", "text").mapInPandas(request, f"shard int, {runs_schema}")
             .groupBy("shard").applyInPandas(classify, f"bucket int, {runs_schema}"))

    ranges = "id binary, first binary, last binary"
    sent = f"shard int, {ranges}, text binary, one binary, two binary"

    def send(packs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        c = {name: _joined(packs, name, kind) for name, kind in _RUNS.items()}
        known = np.isin(c["state"], (_KNOWN, _KNOWN_SORT, _KNOWN_REFILE))
        out = [_cut(c["id"][known] % shards, {n: c[n][known] for n in ("id", "first", "last")}, "shard").assign(text=None)]
        sort = np.flatnonzero((c["state"] == _SORT) | (c["state"] == _KNOWN_SORT))
        sort = sort[np.argsort(c["filed"][sort] % np.uint64(shards), kind="stable")]
        data = {i: t.encode("utf-8", "surrogatepass") for i, t in zip(rows["id"].tolist(), rows["text"])}
        shard = (c["filed"][sort] % np.uint64(shards)).astype(np.int64)
        for s in np.unique(shard):
            at = sort[shard == s]
            text = b"".join(data[i][a:b + length] for i, a, b in zip(c["id"][at].tolist(), c["first"][at].tolist(), c["last"][at].tolist()))
            out.append(pd.DataFrame({"shard": [s], **{n: [c[n][at].tobytes()] for n in ("id", "first", "last")}, "text": [text]}))
        refile = c["state"] >= _REFILE
        if refile.any():
            strings, new, again = _met_again(_string_hashes(data, c["id"][refile], c["first"][refile], c["last"][refile], length))
            out.append(_cut(strings["id"][again] % shards, {"id": strings["id"][again], "first": strings["first"][again], "last": strings["first"][again]}, "shard"))
            out.append(_cut(strings["one"][new] % np.uint64(shards), {n: v[new] for n, v in strings.items()}, "shard"))
        return pd.concat(out, ignore_index=True).reindex(columns=[x.split()[0] for x in sent.split(", ")]).astype({"shard": np.int32})

    # Both times the texts are dealt out as they are, so that Spark shuffles them once.
    segments = found.groupBy("bucket").cogroup(texts.groupBy("bucket")).applyInPandas(send, sent)

    def sort(packs: pd.DataFrame) -> pd.DataFrame:
        hashed, packs = packs[packs["one"].notna()], packs[packs["one"].isna()]
        strings, _, again = _met_again({n: _joined(hashed, n, k) for n, k in (("id", "<i8"), ("first", "<i4"), ("one", "<u8"), ("two", "<u8"))}) if len(
            hashed) else ({"id": np.empty(0, "<i8"), "first": np.empty(0, "<i4")}, None, np.empty(0, bool))
        has_text = packs["text"].notna()
        known, packs = packs[~has_text], packs[has_text]
        ids, first, last = (_joined(packs, c, k) for c, k in (("id", "<i8"), ("first", "<i4"), ("last", "<i4")))
        text = _joined(packs, "text", "u1")
        sizes = last.astype(np.int64) - first + length
        begin = np.cumsum(sizes) - sizes
        wanted = np.zeros(len(text), bool)
        at, run = _ranges(begin, sizes - length + 1)
        wanted[at] = True
        hit = repeated_starts(text, wanted, length)[at] if len(at) else np.empty(0, bool)
        at, run = at[hit], run[hit]
        edge = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (run[1:] != run[:-1])])[:len(at)]
        start = np.flatnonzero(edge)
        end = np.append(start[1:], len(at))[:len(start)] - 1
        shift = first[run[start]] - begin[run[start]]
        ids = np.concatenate([ids[run[start]], _joined(known, "id", "<i8"), strings["id"][again]])
        first = np.concatenate([at[start] + shift, _joined(known, "first", "<i4"), strings["first"][again]]).astype("<i4")
        last = np.concatenate([at[end] + shift, _joined(known, "last", "<i4"), strings["first"][again]]).astype("<i4")
        return _cut(ids % shards, {"id": ids, "first": first, "last": last}, "bucket")

    return segments.groupBy("shard").applyInPandas(sort, f"bucket int, {ranges}")


def covered(first: np.ndarray, last: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """The byte ranges covered by strings that start anywhere from ``first`` to ``last``, merged where they touch."""
    merged: list[list[int]] = []
    for a, b in sorted(zip(first.tolist(), last.tolist())):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b + length)
        else:
            merged.append([a, b + length])
    return [(a, b) for a, b in merged]


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """For every row: its size, how much was removed in how many spans, the hash of the remaining bytes, and the spans."""
    total = docs.select(F.octet_length(text_or_empty()).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = max(8, ceil(total / SHARD_BYTES))
    distinct = docs.groupBy(text_or_empty().alias("text")).agg(F.count("*").alias("copies"))
    texts = stored(distinct.withColumn("id", F.monotonically_increasing_id()).withColumn(
        "bucket", (F.col("id") % shards).cast("int")), "distinct-texts")
    spans = repeated_spans(texts, shards, length, crowd)

    def clean(packs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        ids, first, last = (_joined(packs, c, k) for c, k in (("id", "<i8"), ("first", "<i4"), ("last", "<i4")))
        order = np.argsort(ids, kind="stable")
        ids, first, last = ids[order], first[order], last[order]
        out = []
        for number, text, copies in zip(rows["id"].tolist(), rows["text"], rows["copies"].tolist()):
            data = text.encode("utf-8", "surrogatepass")
            a, b = np.searchsorted(ids, [number, number + 1])
            gone = [(0, len(data))] if copies > 1 and len(data) >= length else covered(first[a:b], last[a:b], length)
            kept, at = hashlib.sha256(), 0
            for start, end in gone:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            out.append((hashlib.sha256(data).hexdigest(), len(data), sum(e - s for s, e in gone), len(gone), kept.hexdigest(),
                        [x for span in gone for x in span]))
        return pd.DataFrame(out, columns=["text_sha256", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    cleaned = stored(spans.groupBy("bucket").cogroup(texts.groupBy("bucket")).applyInPandas(
        clean, "text_sha256 string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>"), "cleaned-texts")
    rows = docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("of_text"))
    return rows.join(small_side(cleaned), F.col("of_text") == F.col("text_sha256")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once in the corpus."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
