"""The corpus jobs against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from weblog_analytics.llm import (
    exact_copies,
    packing,
    pitman_yor,
    repeated_text,
    simhash_groups,
    source_mix,
    top_scores,
    toxicity,
    url_filter,
    warc_archives,
)
from weblog_analytics.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, text_key string, rate double"
PAGES = "page_id long, url string, html string, digest string"


def _words(rng, count):
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bdfgklmnrst") for _ in range(rng.randint(1, 3))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, nulls, repeated rows, a long text; columns with clashing names."""
    rng = random.Random(5)
    shared, base = _words(rng, 150), _words(rng, 300)
    texts = [_words(rng, rng.randint(1, 200)) for _ in range(30)]
    texts += [base, base, base + " end", base.replace("a", "e", 1), None, "", "  ", "Ü &&& ü", "x" * 900, _words(rng, 9000)]
    texts += [_words(rng, 20) + " " + shared + " " + _words(rng, 20) for _ in range(3)]
    made = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "clash", 1.0) for i, t in enumerate(texts)]
    return made + [made[30], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_match_grouping(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    got = exact_copies.exact_copies(docs).collect()
    assert len(got) == len(rows)
    expected = Counter((r[0], max((i for i in groups[r[1] or ""] if i is not None), default=None), len(groups[r[1] or ""])) for r in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(groups)


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 1000):
        values = np.unique(rng.integers(0, 1 << 38, size))
        assert (exact_copies.golomb_decode(exact_copies.golomb_encode(values)) == values).all()


def test_simhash_groups_match_brute_force(docs, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    expected = Counter((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))
    got = simhash_groups.simhash_groups(docs).collect()
    assert Counter((r.doc_id, r.print & (1 << 64) - 1, r.component_id) for r in got) == expected


def test_one_of_repeated_near_copies_stays(spark):
    """Made-up rows: one document three times, a copy of it under another id, rows without an id, and another text."""
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame(
        [(1, text)] * 3 + [(2, text), (None, "no id at all"), (None, "no id at all"), (3, "quite another text")], "doc_id long, text string")
    left = simhash_groups.drop_near_copies(docs).collect()
    assert Counter(r.doc_id for r in left) == {1: 1, 3: 1, None: 1}


def test_posting_lists_link_alike_by_both_ways():
    rng = np.random.default_rng(2)
    prints = np.unique(rng.integers(0, 1 << 16, 700).astype(np.uint64))
    pairs = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert {tuple(sorted(p)) for p in zip(*simhash_groups._links_within(prints, 2))} == pairs


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 1])
def test_repeated_text_matches_brute_force(docs, rows, crowd):
    data = [(r[1] or "").encode() for r in rows]
    starts = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    expected = Counter()
    for r, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if starts[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        left = bytes(b for b, g in zip(d, gone) if not g)
        expected[(r[0], len(d), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())] += 1
    got = repeated_text.remove_repeats(docs, crowd=crowd).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == expected


def test_a_common_passage_does_not_gather_its_texts(spark, monkeypatch):
    """Made-up texts that differ but for one passage shorter than a repeat."""
    rng, sort = random.Random(3), repeated_text.repeated_starts
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage = letters(300)

    def bounded(text, wanted, length):
        assert len(text) < 500_000
        return sort(text, wanted, length)

    monkeypatch.setattr(repeated_text, "repeated_starts", bounded)
    made = spark.createDataFrame([(i, letters(400) + passage + letters(400)) for i in range(4000)], "doc_id long, text string")
    assert repeated_text.remove_repeats(made).where("n_removed > 0").count() == 0


def test_packing_keeps_every_character_and_separates_copies(docs, rows):
    packed = packing.pack_documents(docs, capacity=1000).collect()
    parts = Counter()
    for s in packed:
        assert s.length == sum(len(t) + 1 for t in s.texts) <= 1000
        whole = [t for t in s.texts if len(t) < 999]
        assert len(whole) == len(set(whole))
        parts.update(zip(s.doc_ids, s.starts, s.texts))
    assert parts == Counter((r[0], a, (r[1] or "")[a:a + 999]) for r in rows for a in range(0, max(1, len(r[1] or "")), 999))


def test_best_fit_takes_the_tightest_compatible_sequence():
    pieces = [(0, 8, "a", "p"), (1, 6, "a", "q"), (2, 2, "a", "p"), (3, 1, "a", "r")]
    assert packing.best_fit(pieces, 10, 9.0) == [[0, 3], [1, 2]]


def test_mix_reaches_the_target_shares(spark):
    made = spark.range(20_000).selectExpr("id AS doc_id", "concat('t', id) AS text", "IF(id % 10 = 0, 'few', 'many') AS source")
    mixed = source_mix.mix_sources(made, {"few": 1, "many": 1}).cache()
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["few"] - 10_000) < 500 and abs(counts["many"] - 10_000) < 500
    copies = Counter(r["count"] for r in mixed.where("source = 'few'").groupBy("doc_id").count().collect())
    for n in (1, 3, 5, 8):  # 2,000 documents at a mean of five copies
        chance = math.exp(-5) * 5 ** n / math.factorial(n)
        assert abs(copies[n] - 2000 * chance) < 5 * math.sqrt(2000 * chance)


def test_archives_return_what_was_written(spark, scratch):
    page = "<p>ü</p>" * 40
    made = [(3, "http://a/ b", page, "x"), (1, None, page, "x"), (2, "u", "short", "x"), (5, "u", "short", "x"), (None, "u", page, "x"),
            (4, "u", None, "x"), (6, "u", "z" * (1 << 24), "x"), (7, "u", "after", "x")]
    warc_archives.write_archives(spark.createDataFrame(made, PAGES).coalesce(1), f"{scratch}/w")
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload))
           for r in warc_archives.read_archives(spark, f"{scratch}/w", payloads=True).collect()}
    expected = set()
    for i, _, html, _ in made:
        data = (html or "").encode()
        revisit = i == 3
        expected.add((i, "revisit" if revisit else "response", 1 if revisit else None, len(data), hashlib.sha256(data).hexdigest(), None if revisit else data))
    assert got == expected


def test_damaged_records_are_refused():
    data = warc_archives.record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc_archives.parse_record(data)[2] == b"payload"
    with pytest.raises(ValueError):
        warc_archives.parse_record(data.replace(b"payload\r", b"PAYLOAD\r"))
    with pytest.raises(ValueError):
        list(warc_archives.members([warc_archives._member(data)[:-4]]))


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(4)
    made = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(400)]
    made += [(400, None), (401, [None] * 6), (402, [math.inf] * 6), (None, [9.0] * 6), (403, [1e30] * 6)]
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in made[:400]] + [(403, [math.floor(256 * 1e30)] * 6)]
    vectors = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in top_scores.top_scores(vectors, vectors.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    limit = 2 ** 63 - 1
    for q in range(0, 400, 50):
        scores = sorted((-max(-limit + 1, min(limit, sum(a * b for a, b in zip(usable[q][1], v)))), i) for i, v in usable if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in scores]


def test_blocks_below_the_kth_score_are_skipped():
    rows = np.repeat(np.eye(8) * 100, 64, 0)
    *_, scored = top_scores.best_in_cell(np.array([-1]), np.eye(8)[:1] * 10, np.arange(512), rows, 5, block_rows=64)
    assert scored == 1


def test_toxicity_is_learned_through_misspellings():
    """Invented insults among invented words; the test spells them in ways not seen in training."""
    rng = random.Random(1)
    clean = [_words(rng, 120) for _ in range(1000)]
    insult = lambda: rng.choice([" zwackhead ", " grumpfool "])
    toxic = [insult().join(_words(rng, 40) for _ in range(4)) for _ in range(1000)]
    model = toxicity.train(clean + toxic, np.array([0] * 1000 + [1] * 1000), epochs=150, rare=100.0)
    fresh = [_words(rng, 150) for _ in range(100)]
    insulted = [t + "".join(rng.sample([" zwackheads", " grumpfoools", " zzwackhead"], 2)) for t in fresh]
    cache: dict[bytes, float] = {}
    assert (model.scores(insulted, cache) > 0.7).mean() > 0.9
    assert (model.scores(fresh, cache) < 0.7).mean() > 0.95


def test_addresses_follow_the_longest_rule(spark):
    urls = {1: ("http://A.example.NET/en/x?y", "a.example.net", "/en/x", "example.net/en/", "allow"),
            2: ("http://b.net/de/", "b.net", "/de/", "net/", "block"), 3: ("http://b.net", "b.net", "", None, None),
            4: (None, "", "", None, None), 5: ("no scheme", "", "", None, None), 6: ("x://notexample.com/de/1#a", "notexample.com", "/de/1", None, None),
            7: ("http://w.org/fr/?q=://z", "w.org", "/fr/", "org/fr/", "allow")}
    pages = spark.createDataFrame([(i, u[0], None, "x") for i, u in urls.items()], PAGES)
    for r in url_filter.judge_addresses(pages).collect():
        _, host, path, rule, verdict = urls[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_host_suffixes_outside_the_sample_are_known(spark):
    """Made-up hosts that differ only in their suffix; the trees see few of them."""
    hosts = [(f"s{i}.{top}", top) for i in range(100, 500) for top in ("ab", "ba")]
    pages = [(i, f"http://{host}{path}", None, "x") for i, (host, path) in enumerate((h, p) for h, _ in hosts for p in ("/a", "/b", "/c", ""))]
    judged = url_filter.judge_addresses(spark.createDataFrame(pages, PAGES), (("block", "ab", "/"), ("allow", "ba", "/")), train_rows=200)
    open_pages = judged.where("rule IS NULL").collect()
    assert len(open_pages) == 800 and all(r.verdict == ("block" if r.host.endswith("ab") else "allow") for r in open_pages)


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    rng = random.Random(8)
    nouns, verbs = [_words(rng, 1) + "n" for _ in range(40)], [_words(rng, 1) + "v" for _ in range(40)]
    texts = [(i, " ".join(w for _ in range(20) for w in (rng.choice(nouns), rng.choice(verbs)))) for i in range(300)]
    made = spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")
    got = pitman_yor.score_documents(made).collect()
    assert len(got) == 301 and all(r.n_tokens == 41 for r in got if r.doc_id is not None)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)
    rows = made.selectExpr("false AS held_out", "coalesce(text, '') AS text")
    model, blocks = pitman_yor.fit_pitman_yor(pitman_yor.stored(pitman_yor.vocabulary(rows, 1), "test-vocabulary"), 1)
    block = pitman_yor.Block(blocks.toPandas(), model)
    parents, backing, own = block.predictions()
    unknown = [[model.parent(0, 0, s)] for s in range(pitman_yor.SWEEPS + 1 - pitman_yor.AVERAGED, pitman_yor.SWEEPS + 1)]
    total = np.einsum("sw,sc->c", np.hstack([parents, unknown]), backing) / len(parents) + np.bincount(block.context, own)
    assert len(total) == len({w for _, t in texts for w in t.split()}) + 1 and np.allclose(total, 1)


def test_language_model_tells_words_of_one_ending_apart(spark):
    """Made-up words that all end alike, each followed by a word of its own."""
    rng = random.Random(9)
    texts = [" ".join(f"w{n}ing x{n}ing" for n in rng.choices(range(50), k=20)) for _ in range(300)]
    held = [r for r in pitman_yor.score_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect() if r.held_out]
    # Only every other word is open, one of 50; with endings as contexts the others would cost as much.
    assert held and all(r.score > -1.3 * 20 * math.log10(50) for r in held)


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert exact_copies.exact_copies(nothing).count() == exact_copies.drop_copies(nothing).count() == 0
    assert simhash_groups.drop_near_copies(nothing).count() == repeated_text.remove_repeats(nothing).count() == 0
    assert source_mix.mix_sources(nothing).count() == packing.pack_documents(nothing).count() == 0
    assert toxicity.drop_toxic(nothing, labels).count() == pitman_yor.score_documents(nothing).count() == 0
    assert url_filter.judge_addresses(spark.createDataFrame([], PAGES)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns
    assert corpus_pipeline.run(spark, scratch).count() > 0
