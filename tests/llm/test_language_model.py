"""Counts and base scores of the language model against plain counting, over several blocks and runs of texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from weblog_analytics.llm import pitman_yor


@pytest.mark.parametrize("chars", [2_000_000, 300])
def test_base_scores_match_plain_counting(spark, monkeypatch, chars):
    """Made-up texts with frequent and rare words, odd white space, nulls and repeated rows."""
    monkeypatch.setattr(pitman_yor, "READ_CHARS", chars)
    rng = random.Random(3)
    texts = [" ".join(f"W{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randint(0, 60))) for _ in range(150)]
    rows = [*enumerate([*texts, None, "", " \t\n", "a\u00a0b \u0130 \x1c x", "the " * 3000]), (3, texts[3]), (None, "no id")]
    got = pitman_yor.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()

    def tokens(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]

    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    counts = Counter(t for i, text in rows if not held[i] for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter(
        (i, held[i], len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total,
         round(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens(text)), 6)) for i, text in rows)
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert all(r.score < 0 for r in got)


@pytest.mark.parametrize(("customers", "opening", "discount"), [(65, 4.0, 0.5), (200, 1.0, 0.8), (1000, 4.0, 0.5), (1500, 50.0, 0.7)])
def test_tables_of_frequent_words_follow_their_distribution(customers, opening, discount):
    """The weight of t tables is opening ** t times the number of seatings, here counted customer by customer."""
    tables = np.arange(customers + 1)
    weights = np.where(tables == 1, 0.0, -np.inf)
    for seated in range(1, customers):
        with np.errstate(divide="ignore"):
            joined = weights + np.log(np.maximum(seated - tables * discount, 0))
        weights = np.logaddexp(np.append(-np.inf, weights[:-1]), joined)
    weights += tables * np.log(opening)
    chance = np.exp(weights - weights.max())
    mean = (chance * tables).sum() / chance.sum()
    spread = ((chance * tables ** 2).sum() / chance.sum() - mean ** 2) ** 0.5
    drawn = pitman_yor.sample_tables(np.full(4000, customers), np.full(4000, opening), discount, np.random.default_rng(1).random(4000))
    assert drawn.mean() == pytest.approx(mean, rel=0.05) and drawn.std() == pytest.approx(spread, rel=0.15)
