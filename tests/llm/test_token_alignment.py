"""Token alignment against a plain loop over offsets, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from weblog_analytics.llm import token_alignment as alignment

DOCS = "doc_id long, text string, doc string, n_a long, block string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts, tok):
    """Tokens as the libraries give them, links pair by pair."""
    links, rows, docs_of = [], [], Counter()
    for text in texts:
        a = tok._a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tok._b.encode(text) if text else []
        if b"".join(tok.b_bytes[i] for i in b) != (" " + text).encode():
            a, b = [], []
        groups, ours, theirs, i, j, at, other = [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= other:
                ours.append(a[i])
                at, i = at + len(tok.a_bytes[a[i]]), i + 1
            else:
                theirs.append(b[j])
                other, j = other + len(tok.b_bytes[b[j]]), j + 1
            if at == other:
                groups.append((ours, theirs))
                ours, theirs = [], []
        own = [(x, y) for g in groups for x in g[0] for y in g[1]]
        docs_of.update(set(own))
        links.append(own)
        written = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        rows.append((len(a), len(b), len(groups), len(own), hashlib.sha256(written.encode()).hexdigest() if a else ""))
    best = defaultdict(int)
    for (a, _), n in docs_of.items():
        best[a] = max(best[a], n)
    ends = [(sum(docs_of[p] == best[p[0]] for p in own), sum(docs_of[p] for p in own)) for own in links]
    return [(*row[:4], *end, row[4]) for row, end in zip(rows, ends)], docs_of


TEXTS = ["Hello world, hello words.", "Hello world, hello words.", "unbelievable misspelingz  of   thwhtion", "", None, " ", "\n\t x",
         "Zoë søger 日本語のテキスト 🙂🙂 é", "<|endoftext|> <s> </s> <unk> <0x41> A", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "a\x00b ▁ c",
         "To th Erin therble hendan of to the thingblest " * 40]


def test_alignment_matches_a_plain_loop(spark, files, monkeypatch):
    rows = [(i, t, "clash", 1, "clash") for i, t in enumerate(TEXTS)] + [(None, "Hello you.", None, None, None), (0, TEXTS[0], "", 0, "")]
    documents, pairs = alignment.aligned_documents(spark.createDataFrame(rows, DOCS).repartition(3), *files)
    expected, docs_of = brute_force([r[1] or "" for r in rows], alignment._tokenizers(*files))
    assert Counter(map(tuple, documents.collect())) == Counter((row[0], *e) for row, e in zip(rows, expected))
    assert {(r.a, r.b): r.docs for r in pairs.collect()} == docs_of


def test_words_are_tokenized_as_in_their_texts(spark, files, monkeypatch):
    """Real punctuation, white space and languages: the documents of the smallest data set, beside odd made-up texts."""
    tok = alignment._tokenizers(*files)
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = [r.text or "" for r in table.select("text").collect()] + [(t or "") * 3 for t in TEXTS]
    texts += ["it 's a  b\x1c c\u00a0d \u3000e 1 2 ½ x' s ! ?", " a b ", "a\n b \r\n c"]
    monkeypatch.setattr(alignment, "_ENCODED_CHARS", 5000)
    for text, a, b in zip(texts, *tok.encode(texts)):
        if a:
            assert a == tok._a.encode(" " + text, add_special_tokens=False).ids and b == tok._b.encode(text)
    assert sum(map(bool, tok.encode(texts)[0])) > 0.9 * sum(map(bool, texts))


def test_different_words_share_calls_of_the_tokenizer(files, monkeypatch):
    """A text of its own costs more than its tokens, so words don't go to the byte-level tokenizer one by one."""
    tok, sent = alignment._tokenizers(*files), []

    class Recorder:
        def encode_batch_fast(self, texts, _real=tok._a, **options):
            sent.extend(texts)
            return _real.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tok, "_a", Recorder())
    texts = [" ".join(f"made-up{i}" for i in range(at, at + 100)) for at in range(0, 1000, 50)]
    alignment._coded_block("0", texts, texts, tok, np.zeros(len(tok.a_bytes), np.int64))
    assert 0 < len(sent) <= 100


def test_many_blocks_give_the_same_documents(files, monkeypatch):
    """Blocks of one text each count the same pairs as one block of all texts."""
    tok = alignment._tokenizers(*files)
    texts = [t or "" for t in TEXTS]
    together, apart = (np.zeros(len(tok.a_bytes), np.int64) for _ in range(2))
    whole = alignment._coded_block("0", texts, texts, tok, together)
    single = [alignment._coded_block("0", [t], [t], tok, apart) for t in texts]
    assert (together == apart).all() and whole["sha"] == [s["sha"][0] for s in single]


def test_a_reader_holds_few_blocks_at_once(spark, files, monkeypatch):
    """A task reads the blocks of a whole file, but only a few of them at a time."""
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 1)
    blocks = alignment._blocks(spark.createDataFrame([(i, f"made-up text {i}", "", 0, "") for i in range(40)], DOCS).coalesce(1), *files)
    groups = [file.row_group(i).num_rows for path in blocks.inputFiles() for file in [pq.ParquetFile(urlparse(path).path).metadata]
              for i in range(file.num_row_groups)]
    assert max(groups) <= 2 and sum(groups) == blocks.count()


def test_no_documents(spark, files):
    documents, pairs = alignment.aligned_documents(spark.createDataFrame([], DOCS), *files)
    assert documents.count() == pairs.count() == 0
