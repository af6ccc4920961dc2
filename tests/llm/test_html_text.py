"""Main text of pages: block parsing by hand, gradients by differences, and held-out pages built another way."""

from __future__ import annotations

import random

import numpy as np
import pytest

from weblog_analytics.llm import html_text

PAGES = "page_id long, url string, html string, text string, n_chars string"


def _prose(rng, count):
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bdfgklmnrst") for _ in range(rng.randint(1, 3))) for _ in range(count)) + "."


def _page(rng):
    """A made-up page that marks its parts, and its article."""
    paragraphs = [_prose(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 9))]
    menu = "".join(f"<li><a href='/{i}'>{_prose(rng, 1)}</a>" for i in range(rng.randint(2, 8)))
    body = "".join(f"<p>{p[:9]}<b>{p[9:]}</b>" for p in paragraphs)
    html = (f"<html><head><title>x</title><style>p{{}}</style><body><header>{_prose(rng, 3)}</header><nav><ul>{menu}</ul></nav>"
            f"<article><h1>Title &amp; more</h1>{body}</article><aside>{_prose(rng, 20)}</aside><footer>&copy; {_prose(rng, 4)}</footer>")
    return html, " ".join(["Title & more", *paragraphs])


@pytest.fixture(scope="module")
def model():
    rng = random.Random(2)
    return html_text.train([html_text.page_blocks(_page(rng)[0]) for _ in range(150)])


def test_blocks_of_untidy_markup():
    page = ("text <b>bo</b>ld<br>next&nbsp;&eacute;&#33; <p class='leadIn big'>one<p>two <script>var a = '</p>'</script><!-- no --> &am"
            "<ul><li>a<li><a href=x>b</a> c</ul><div id=x>5 < 6</p></div></span>end<style>cut")
    blocks = html_text.page_blocks(page)
    assert [b.text for b in blocks] == ["text bold next é!", "one", "two &am", "a", "b c", "5 < 6", "end"]
    assert blocks[1].path == {"p", "lead", "in", "big"} and blocks[2].path == {"p"}
    assert [round(b.linked, 2) for b in blocks if b.text == "b c"] == [0.33]
    assert html_text.page_blocks("") == html_text.page_blocks("<p> \n</p>") == []


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = html_text.BlockLabeller()
    model.weights = [w.astype(np.float64) for w in model.weights]
    features, sizes, labels = rng.normal(size=(9, 2 * html_text.HASHED + 4)), np.array([2, 4, 3]), rng.integers(0, 2, 9)

    def loss():
        margins = model._run(features @ model.weights[0], sizes)[0]
        return np.mean(np.log1p(np.exp(margins)) - labels * margins)

    for weights, gradient in zip(model.weights, model.gradients(features, sizes, labels)):
        for _ in range(4):
            at = tuple(rng.integers(0, n) for n in weights.shape)
            kept, step = weights[at], 0.02
            weights[at] = kept + step
            above = loss()
            weights[at] = kept - step
            below = loss()
            weights[at] = kept
            assert gradient[at] == pytest.approx((above - below) / (2 * step), rel=0.02, abs=2e-5)


def test_held_out_pages_are_read_exactly(model):
    rng = random.Random(4)
    pages = [_page(rng) for _ in range(100)]
    blocks = [html_text.page_blocks(html) for html, _ in pages]
    texts = [" ".join(b.text for b, main in zip(page, kept) if main) for page, kept in zip(blocks, model.is_main(blocks))]
    assert texts == [text for _, text in pages]


def test_pages_built_another_way(model):
    """The same kinds of parts under names and in places that no training page had."""
    rng, right, all_blocks = np.random.default_rng(8), 0, 0
    made = random.Random(6)
    for _ in range(100):
        page = html_text.page_blocks(_page(made)[0])
        blocks, main = html_text._redressed(page, html_text.marked_blocks(page), [b.text for b in page], rng)
        right += int((model.is_main([blocks])[0] == main).sum())
        all_blocks += len(blocks)
    assert right / all_blocks > 0.97


def test_pages_table(spark):
    rng = random.Random(9)
    pages = [_page(rng) for _ in range(60)]
    rows = [(i, f"u{i}", html, "clash", "clash") for i, (html, _) in enumerate(pages)]
    rows += [(100, None, None, None, None), (101, "", "", "", ""), (0, "u0", pages[0][0], None, None), (None, None, "<nav>a</nav>", None, None)]
    table = spark.createDataFrame(rows, PAGES).repartition(3)
    fitted = html_text.fit_labeller(table)
    got = table.select("page_id", html_text.main_text(fitted).alias("found")).collect()
    expected = {i: text for i, (_, text) in enumerate(pages)} | {100: "", 101: "", None: ""}
    assert len(got) == len(rows) and all(r.found == expected[r.page_id] for r in got)
    assert html_text.fit_labeller(table.limit(0)) is None
    plain = spark.createDataFrame([(1, None, "<p>a<div>b", None, None)], PAGES)
    assert plain.select(html_text.main_text(html_text.fit_labeller(plain))).first()[0] == "a b"
