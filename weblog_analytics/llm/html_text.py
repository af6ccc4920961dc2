"""The main text of web pages, block by block, judged by a recurrent network.

A page is read as the sequence of its text blocks. Each block is described by
the tags, classes and ids around it, by its hashed words, and by its length and
share of link text. A bidirectional LSTM reads the whole sequence before it
judges a block, so a plain paragraph among comments is told from one in the
article. The network is small, written in numpy, and trained on the pages
themselves: where a page marks its article and its other parts, the marks are
the labels. The same blocks are shown again under other names and in other
orders, so that pages built differently are read as well.

Scripts, styles and the like are never text. Null and empty pages, and pages
whose blocks are all judged to be other parts, have an empty text. If no page
marks its article, every block counts as main text. Repeated rows get equal
texts; an empty table gives an empty result.
"""

from __future__ import annotations

import pickle
import re
import string
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.sources.tables import read_table

TRAIN_PAGES = 400
TRAIN_PAGE_CHARS = 200_000
HASHED = 512
HIDDEN = 12
_BATCH_BLOCKS = 4096

# Elements whose text is never shown, elements without an end, and elements that don't interrupt a line of text.
HIDDEN_TAGS = {"script", "style", "template", "noscript", "title", "textarea", "select", "iframe", "object", "svg"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
               "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_WITHIN_LINE = INLINE_TAGS | HIDDEN_TAGS
# An element of these kinds ends an open one of the same group.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})

# How pages name their parts; the first list is the article, the others are what surrounds it.
ARTICLE_NAMES = ("article", "main", "content", "post", "entry", "story", "body", "text")
OTHER_NAMES = {
    "menu": ("nav", "menu", "navigation", "navbar", "breadcrumb", "toc"),
    "header": ("header", "masthead", "banner", "topbar"),
    "footer": ("footer", "copyright", "legal", "colophon"),
    "sidebar": ("aside", "sidebar", "related", "widget", "popular", "recommended"),
    "notice": ("notice", "cookie", "consent", "alert", "newsletter", "subscribe", "popup", "disclaimer"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "promo"),
    "form": ("form", "login", "search", "signup", "contact"),
    "comments": ("comments", "comment", "replies", "reply", "discussion", "disqus"),
}
_KINDS = {name: kind for kind, names in OTHER_NAMES.items() for name in names}
_PLAIN_TAGS = {"p", "ul", "ol", "li", "a", "b"}
_HEADINGS = ("h1", "h2", "h3")
_NAME = re.compile("[a-z]+")


class Block(NamedTuple):
    path: frozenset[str]  # names of the tags around the text, and words of their classes and ids
    text: str
    linked: float  # share of characters inside links


class _Page(HTMLParser):
    """Collects the text blocks of a page; unclosed and misplaced tags are taken as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, frozenset[str]]] = []
        self._unseen = self._links = self._linked = 0
        self._pieces: list[str] = []
        self._path: frozenset[str] | None = None

    def _break(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append(Block(self._path, text, min(self._linked / len(text), 1.0)))
        self._pieces, self._path, self._linked = [], None, 0

    def _close_from(self, at: int) -> None:
        for tag, _ in self._open[at:]:
            self._unseen -= tag in HIDDEN_TAGS
            self._links -= tag == "a"
        del self._open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._pieces.append(" ")
        if tag not in _WITHIN_LINE:
            self._break()
            ending = next((group for group in SIBLINGS if tag in group), {"p"})
            for at in range(len(self._open) - 1, -1, -1):
                if self._open[at][0] in ending:
                    self._close_from(at)
                    break
                if self._open[at][0] not in _WITHIN_LINE | {"p"}:
                    break
        if tag not in VOID_TAGS:
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "itemprop"))
            self._open.append((tag, frozenset([tag, *_NAME.findall(re.sub("([a-z])([A-Z])", r"\1 \2", named).lower())])))
            self._unseen += tag in HIDDEN_TAGS
            self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in _WITHIN_LINE:
            self._break()
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._close_from(at)
                break

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        self._pieces.append(data)
        if self._path is None and not data.isspace():
            self._path = frozenset().union(*(names for _, names in self._open))
        if self._links:
            self._linked += len(data)


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space made single spaces."""
    page = _Page()
    page.feed(html)
    page.close()
    page._break()
    return page.blocks


def _features(blocks: list[Block]) -> np.ndarray:
    """Names around each block, its words (averaged), and its length, link share and closing punctuation."""
    out = np.zeros((len(blocks), 2 * HASHED + 4), np.float32)
    for row, block in zip(out, blocks):
        row[[crc32(name.encode()) % HASHED for name in block.path]] = 1
        words = block.text.lower().split()
        hashed = np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) % HASHED for w in words), np.int64, len(words))
        row[HASHED:2 * HASHED] = np.bincount(hashed, minlength=HASHED) / len(words)
        row[-4:] = np.log1p(len(block.text)) / 5, block.linked, block.text[-1] in string.punctuation, 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _lstm(inputs: np.ndarray, present: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """Runs over (steps, pages, 4 * HIDDEN) inputs; where a page has no block, its state stays. Also gives what ``_lstm_back`` needs."""
    h = c = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    outputs, steps = [], []
    for x, here in zip(inputs, present[:, :, None]):
        a = x + h @ recurrent
        gates, g = _sigmoid(a[:, :3 * HIDDEN]), np.tanh(a[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, axis=1)
        squashed = np.tanh(f * c + i * g)
        steps.append((h, c, i, f, o, g, squashed, here))
        c = np.where(here, f * c + i * g, c)
        h = np.where(here, o * squashed, h)
        outputs.append(h)
    return np.array(outputs), steps


def _lstm_back(given: np.ndarray, steps: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights from those of the outputs."""
    dh = dc = np.zeros_like(given[0])
    d_recurrent, d_inputs = np.zeros_like(recurrent), []
    for d_out, (h, c, i, f, o, g, squashed, here) in zip(given[::-1], reversed(steps)):
        dh = dh + d_out
        own, inner = dh * here, dc * here
        inner = inner + own * o * (1 - squashed ** 2)
        da = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), own * squashed * o * (1 - o), inner * i * (1 - g ** 2)], axis=1)
        dc = inner * f + dc * ~here
        dh = da @ recurrent.T + dh * ~here
        d_recurrent += h.T @ da
        d_inputs.append(da)
    return np.array(d_inputs[::-1]), d_recurrent


class BlockLabeller:
    """Weights: inputs of both directions, a recurrent matrix for each, and the output layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = 1 / np.sqrt(HIDDEN)
        self.weights = [rng.normal(0, 0.1, (2 * HASHED + 4, 8 * HIDDEN)), rng.normal(0, scale, (HIDDEN, 4 * HIDDEN)),
                        rng.normal(0, scale, (HIDDEN, 4 * HIDDEN)), rng.normal(0, scale, (2 * HIDDEN + 1, 1))]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def _run(self, projected: np.ndarray, sizes: np.ndarray) -> tuple:
        """Margins per block of pages laid one after the other, and the state for a training step."""
        present = np.arange(sizes.max())[:, None] < sizes
        at = present.T.nonzero()[::-1]
        padded = np.zeros((*present.shape, 8 * HIDDEN), np.float32)
        padded[at] = projected
        ahead, ahead_steps = _lstm(padded[:, :, :4 * HIDDEN], present, self.weights[1])
        back, back_steps = _lstm(padded[::-1, :, 4 * HIDDEN:], present[::-1], self.weights[2])
        hidden = np.concatenate([ahead[at], back[::-1][at], np.ones((len(projected), 1), np.float32)], axis=1)
        return (hidden @ self.weights[3])[:, 0], hidden, at, present.shape, ahead_steps, back_steps

    def gradients(self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss over all blocks."""
        margins, hidden, at, shape, ahead_steps, back_steps = self._run(features @ self.weights[0], sizes)
        error = ((_sigmoid(margins) - labels) / len(labels)).astype(np.float32)[:, None]
        d_hidden = error @ self.weights[3].T
        ahead, back = (np.zeros((*shape, HIDDEN), np.float32) for _ in range(2))
        ahead[at], back[at] = d_hidden[:, :HIDDEN], d_hidden[:, HIDDEN:2 * HIDDEN]
        d_ahead, d_first = _lstm_back(ahead, ahead_steps, self.weights[1])
        d_back, d_second = _lstm_back(back[::-1], back_steps, self.weights[2])
        d_inputs = np.concatenate([d_ahead[at], d_back[::-1][at]], axis=1)
        return [features.T @ d_inputs, d_first, d_second, hidden.T @ error]

    def is_main(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        filled = [blocks for blocks in pages if blocks]
        if not filled:
            return [np.empty(0, bool) for _ in pages]
        blocks = [block for page in filled for block in page]
        projected = np.concatenate([_features(blocks[i:i + 1024]) @ self.weights[0] for i in range(0, len(blocks), 1024)])
        sizes = np.array([len(page) for page in filled])
        judged = iter(np.split(self._run(projected, sizes)[0] > 0, np.cumsum(sizes)[:-1]))
        return [next(judged) if page else np.empty(0, bool) for page in pages]


def marked_blocks(blocks: list[Block]) -> list[str] | None:
    """The part that each block belongs to by the page's own marks ('' for the article), None if the page marks no article."""
    kinds = [next((_KINDS[name] for name in sorted(block.path) if name in _KINDS), None) for block in blocks]
    inside = [bool(block.path & {"article", "main"}) for block in blocks]
    return [kind or ("" if own else "unnamed") for kind, own in zip(kinds, inside)] if any(inside) else None


def _redressed(blocks: list[Block], kinds: list[str], prose: list[str], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The page as another site might build it: parts under other names, and further parts around and inside the article."""

    def named(kind: str) -> frozenset[str]:
        around = ["html", "body", *rng.choice(["div", "section", "wrapper", "container", "page", "inner"], 2)]
        own = OTHER_NAMES[kind] if kind else ARTICLE_NAMES
        return frozenset(map(str, [*around, *rng.choice(own, int(rng.integers(1, 4)))]))

    names = {kind: named(kind) if kind in OTHER_NAMES or not kind else frozenset(["html", "body", "div"]) for kind in {*kinds, ""}}
    heading = str(rng.choice(_HEADINGS))
    parts = [(Block(names[kind] | (block.path & _PLAIN_TAGS) | ({heading} if block.path & {*_HEADINGS} else set()), *block[1:]), not kind)
             for block, kind in zip(blocks, kinds)]
    article = [i for i, (_, main) in enumerate(parts) if main]
    for _ in range(int(rng.integers(0, 6))):
        kind = str(rng.choice(list(OTHER_NAMES)))
        within = names[""] if rng.random() < 0.5 else frozenset()
        tags = [["p"], ["div"], ["li", "ul"], ["a", "li", "ul"], [heading]][int(rng.integers(0, 5))]
        path = named(kind) | within | frozenset(tags)
        texts = [prose[i] for i in rng.integers(0, len(prose), int(rng.integers(1, 5)))]
        texts = [t if rng.random() < 0.5 else " ".join(t.split()[:int(rng.integers(1, 8))]) for t in texts]
        places = [0, len(parts)] if not within else [article[0], article[-1] + 1, int(rng.choice(article))] if article else [0]
        place = int(rng.choice(places))
        parts[place:place] = [(Block(path, t, float("a" in tags)), False) for t in texts]
        article = [i for i, (_, main) in enumerate(parts) if main]
    return [block for block, _ in parts], [main for _, main in parts]


def train(pages: list[list[Block]], epochs: int = 10, views: int = 4, pages_a_step: int = 16, rate: float = 0.01,
          seed: int = 7) -> BlockLabeller | None:
    """Learns from the pages that mark their article, each as it is and in ``views`` other dresses; None without any."""
    marked = [(blocks, kinds) for blocks in pages if (kinds := marked_blocks(blocks))]
    if not marked:
        return None
    rng = np.random.default_rng(seed)
    prose = [block.text[:2000] for blocks, _ in marked for block in blocks]
    shown = [(blocks, [not kind for kind in kinds]) for blocks, kinds in marked]
    shown += [_redressed(blocks, kinds, prose, rng) for blocks, kinds in marked for _ in range(views)]
    shown.sort(key=lambda page: len(page[0]))
    steps = [
        (_features([block for blocks, _ in some for block in blocks]).astype(np.float16), np.array([len(blocks) for blocks, _ in some]),
         np.array([main for _, kinds in some for main in kinds], np.float32))
        for some in (shown[i:i + pages_a_step] for i in range(0, len(shown), pages_a_step))]
    model = BlockLabeller(seed)
    mean, spread = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    count = 0
    for epoch in range(epochs):
        for step in rng.permutation(len(steps)):
            features, sizes, labels = steps[step]
            features = features.astype(np.float32)
            features[rng.random(len(features)) < 0.5, HASHED:2 * HASHED] = 0  # words never seen say nothing
            count += 1
            for k, gradient in enumerate(model.gradients(features, sizes, labels)):  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * gradient
                spread[k] = 0.99 * spread[k] + 0.01 * gradient ** 2
                step_size = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99 ** count) / (1 - 0.9 ** count)
                model.weights[k] -= (step_size * mean[k] / (np.sqrt(spread[k]) + 1e-8)).astype(np.float32)
    return model


def fit_labeller(pages: DataFrame, rows: int = TRAIN_PAGES) -> BlockLabeller | None:
    """Trains on at most ``rows`` pages of bounded length, chosen by hash over all of them."""
    html = pages.select(F.col("html").cast("string").alias("html")).where(F.length("html").between(1, TRAIN_PAGE_CHARS))
    sample = html.withColumn("order", F.xxhash64("html")).orderBy("order", "html").limit(rows)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = sorted(text for batch in batches for text in batch["html"])
        yield pd.DataFrame({"model": [pickle.dumps(train([page_blocks(text) for text in found]))]})

    # The bounded sample trains in one task; only the model comes to the driver.
    fitted = sample.select("html").repartition(1).mapInPandas(fit, "model binary").first()
    return pickle.loads(fitted[0]) if fitted else None


def main_text(model: BlockLabeller | None) -> Column:
    """The main text of the whole ``html`` of a row."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found, waiting, blocks = [], [], 0
            for i, html in enumerate(batch, 1):
                waiting.append(page_blocks(html))
                blocks += len(waiting[-1])
                if blocks >= _BATCH_BLOCKS or i == len(batch):
                    judged = model.is_main(waiting) if model else [np.ones(len(page), bool) for page in waiting]
                    found += [" ".join(b.text for b, main in zip(page, kept) if main) for page, kept in zip(waiting, judged)]
                    waiting, blocks = [], 0
            yield pd.Series(found, dtype=object)

    texts.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(texts, "string")(F.coalesce(F.col("html").cast("string"), F.lit("")))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page under ``data_dir`` and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text(fit_labeller(pages)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
