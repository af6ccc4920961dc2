"""Toxicity scores from averaged subword embeddings and a linear softmax.

Each word is a bag of character n-grams, so a misspelling never seen in
training shares most of its vectors with the word it came from. A text is read
whole, in windows of ``window`` words: a window's embedding is the average over
its words, each taken once, and a text is as toxic as its most toxic window, which keeps a few
insults visible in a text of any length. Embeddings and softmax are trained
together, each text being represented by its currently highest window.

Null and empty texts, and every text when no labelled rows of both classes are
available, get the score of a text without words. Rows with a null label are
not learned from. Repeated rows get equal scores.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import text_or_empty
from weblog_analytics.sources.tables import read_table

THRESHOLD = 0.7
TRAIN_ROWS_PER_CLASS = 2500
_CACHED_WORDS = 500_000


def subwords(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 3- to 5-grams of ``<word>``: bucket numbers, and for each the word's position; ordered by word within a size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    found, owners = [], []
    for size in (3, 4, 5):
        count = len(data) - size + 1
        if count <= 0:
            continue
        inside = np.flatnonzero(owner[:count] == owner[size - 1:])
        code = np.full(len(inside), size, np.uint64)
        for step in range(size):
            code = (code ^ data[inside + step]) * np.uint64(0x100000001B3)
        found.append(((code ^ (code >> np.uint64(29))) % np.uint64(buckets)).astype(np.int64))
        owners.append(owner[inside])
    return np.concatenate([np.empty(0, np.int64), *found]), np.concatenate([np.empty(0, np.int64), *owners])


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").split()


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # buckets x dimensions
    weights: np.ndarray  # dimensions x 2 classes
    bias: np.ndarray
    window: int

    def word_margins(self, words: list[bytes]) -> np.ndarray:
        """How far each word's average subword vector leans towards the toxic class."""
        if not words:
            return np.empty(0)
        lean = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        buckets, owners = subwords(words, len(lean))
        count = np.maximum(np.bincount(owners, minlength=len(words)), 1)
        return np.bincount(owners, lean[buckets], len(words)) / count

    def scores(self, texts: Iterator[str], cache: dict[bytes, float]) -> np.ndarray:
        """The probability of the toxic class for each text; ``cache`` keeps the margins of words met before."""
        split = [_words(t) for t in texts]
        fresh = list({w for words in split for w in words if w not in cache})
        if len(cache) + len(fresh) > _CACHED_WORDS:
            cache.clear()
            fresh = list({w for words in split for w in words})
        cache.update(zip(fresh, self.word_margins(fresh).tolist()))
        margin = np.zeros(len(split))
        for i, words in enumerate(split):
            margin[i] = max((sum(map(cache.__getitem__, set(words[at:at + self.window])))
                             for at in range(0, len(words), self.window)), default=0) / self.window
        return 1 / (1 + np.exp(-np.clip(margin + self.bias[1] - self.bias[0], -500, 500)))


def _subword_lists(words: list[bytes], buckets: int, step: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of all words one after the other, and how many each has; made in steps to save memory."""
    lists, counts = [], []
    for i in range(0, len(words), step):
        found, owners = subwords(words[i:i + step], buckets)
        lists.append(found[np.argsort(owners, kind="stable")].astype(np.int32))
        counts.append(np.bincount(owners, minlength=len(words[i:i + step])))
    return np.concatenate(lists), np.concatenate(counts)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of several runs one after the other, and for each the number of its run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(run)) + (starts - np.cumsum(sizes) + sizes)[run], run


def train(texts: list[str], labels: np.ndarray, dimensions: int = 4, buckets: int = 1 << 17, window: int = 64,
          epochs: int = 80, rate: float = 0.15, rare: float = 20.0, seed: int = 5) -> ToxicityModel:
    """Fits embeddings and softmax together by gradient descent on the logistic loss of one window of each text.

    Windows are drawn at random in the first third; later a toxic text is shown
    by its most toxic window, and every other clean one too. At the end the softmax
    is fitted once more, to the highest windows of texts kept back. A subword's step is
    damped by how many texts hold it plus ``rare``, so that common subwords do not
    drown the others and those of a few texts are not learned by heart.
    """
    rng = np.random.default_rng(seed)
    filled = [i for i, t in enumerate(texts) if t.split()]
    labels = np.asarray(labels, int)[filled]
    model = ToxicityModel(np.zeros((buckets, dimensions)), rng.choice([-1.0, 1.0], (dimensions, 2)) / dimensions, np.zeros(2), window)
    if len({*labels.tolist()}) < 2:
        return model
    ids: dict[bytes, int] = {}
    held, windows_of_text, texts_with = [], [], []
    for i in filled:
        tokens = np.fromiter((ids.setdefault(w, len(ids)) for w in _words(texts[i])), np.int32)
        parts = [np.unique(tokens[i:i + window]) for i in range(0, len(tokens), window)]
        held += parts
        windows_of_text.append(len(parts))
        texts_with.append(np.unique(tokens))
    sizes, flat = np.array([len(p) for p in held]), np.concatenate(held)
    starts, windows_of_text = np.cumsum(sizes) - sizes, np.array(windows_of_text)
    first_of_text = np.cumsum(windows_of_text) - windows_of_text
    grams, gram_count = _subword_lists(list(ids), buckets)
    gram_start = np.cumsum(gram_count) - gram_count
    spread = np.bincount(np.concatenate(texts_with), minlength=len(ids))
    damping = len(labels) * window * gram_count.mean() / (np.bincount(grams, np.repeat(spread, gram_count), buckets) + rare)
    target, balance = np.eye(2)[labels], (len(labels) / 2 / np.bincount(labels))[labels]

    # A fifth of the texts is kept back for the last fit, whose margins then aren't learned by heart.
    kept_back = rng.permutation(len(labels)) % 5 == 0
    shown_weight = np.where(kept_back, 0, balance)

    def by_word(values: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
        return np.stack([np.bincount(at, column, count) for column in values.T], 1)

    def window_margins() -> np.ndarray:
        lean = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])
        return np.add.reduceat((np.add.reduceat(lean.astype(np.float32)[grams], gram_start) / gram_count)[flat], starts) / window

    for epoch in range(epochs):
        chosen = first_of_text + (rng.random(len(labels)) * windows_of_text).astype(np.int64)
        if 3 * epoch >= epochs:
            margins = window_margins()
            highest = np.array([a + np.argmax(margins[a:a + n]) for a, n in zip(first_of_text, windows_of_text)])
            chosen = np.where((labels == 1) | (rng.random(len(labels)) < 0.5), highest, chosen)
        at, text_of = _ranges(starts[chosen], sizes[chosen])
        used, position = np.unique(flat[at], return_inverse=True)
        at, word = _ranges(gram_start[used], gram_count[used])
        gram = grams[at]
        vectors = by_word(model.embeddings[gram], word, len(used)) / gram_count[used, None]
        bags = by_word(vectors[position], text_of, len(labels)) / window
        logits = bags @ model.weights + model.bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - target) * shown_weight[:, None] / len(labels)
        to_word = by_word((error @ model.weights.T / window)[text_of], position, len(used)) / gram_count[used, None]
        model.embeddings -= rate * window * damping[:, None] * by_word(to_word[word], gram, buckets)
        model.weights -= rate * bags.T @ error
        model.bias -= rate * error.sum(0)
    if len({*labels[kept_back].tolist()}) < 2:
        kept_back[:] = True
    highest = np.maximum.reduceat(window_margins(), first_of_text)[kept_back]
    scale, shift = _logistic(highest, labels[kept_back], balance[kept_back])
    model.weights *= scale
    model.bias = np.array([0.0, shift])
    return model


def _logistic(margins: np.ndarray, labels: np.ndarray, balance: np.ndarray, ridge: float = 0.0005) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one feature, by Newton steps on a standardised scale."""
    centre, spread = margins.mean(), margins.std() + 1e-9
    x = np.stack([(margins - centre) / spread, np.ones(len(margins))], 1)
    fit = np.zeros(2)
    for _ in range(30):
        odds = 1 / (1 + np.exp(-x @ fit))
        gradient = x.T @ (balance * (odds - labels)) / len(x) + ridge * fit
        curvature = (x * (balance * odds * (1 - odds))[:, None]).T @ x / len(x) + ridge * np.eye(2)
        fit -= np.linalg.solve(curvature, gradient)
    return fit[0] / spread, fit[1] - fit[0] * centre / spread


def held_out() -> Column:
    """Every third document by a checksum of its doc_id is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAIN_ROWS_PER_CLASS) -> ToxicityModel:
    """Trains on at most ``rows_per_class`` labelled training rows of each class, chosen by hash over all of them."""
    marks = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic_label")).where(~held_out())
    order = F.xxhash64("doc_id")
    chosen = [marks.where(F.col("toxic_label") == c).orderBy(order, "doc_id").limit(rows_per_class) for c in (0, 1)]
    picked = F.broadcast(chosen[0].union(chosen[1]).withColumnRenamed("doc_id", "labelled_id"))  # bounded by rows_per_class
    rows = (docs.select("doc_id", text_or_empty().alias("text")).join(picked, F.col("doc_id") == F.col("labelled_id"))
            .dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic_label"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic_label": []}), *batches]).sort_values("doc_id")
        yield pd.DataFrame({"model": [pickle.dumps(train(sample["text"].tolist(), sample["toxic_label"].to_numpy(int)))]})

    # The bounded sample trains in one task; only the model comes to the driver.
    fitted = rows.repartition(1).mapInPandas(fit, "model binary").first()
    return pickle.loads(fitted[0]) if fitted else train([], np.empty(0, int))


def toxicity_score(model: ToxicityModel) -> Column:
    """The score of a row's whole text as a column."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[bytes, float] = {}
        for texts in batches:
            # Small steps bound the words held at once.
            yield pd.Series(np.concatenate([model.scores(texts.iloc[i:i + 256], cache) for i in range(0, len(texts), 256)] or [np.empty(0)]))

    scores.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scores, "double")(text_or_empty())


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows scored at or above ``threshold`` by a model trained on them and ``labels``."""
    return docs.where(toxicity_score(fit_toxicity(docs, labels)) < threshold)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
