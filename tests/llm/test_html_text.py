from __future__ import annotations

import random

import pytest

from quaylake.llm import html_text

WORDS = [f"w{i}é" for i in range(300)] + ["the", "and", "of"] * 40


@pytest.fixture(scope="module")
def model():
    return html_text.trained_labeller(WORDS)


def test_blocks_decode_references_and_skip_scripts():
    page = """<title>x</title><script>var t="</p>";</script><!-- <p>no</p> --><div class='a b'>A&amp;B <b>c</b>d<br>e
    <p>one<p>two &lt;3</div><style>p{}</style>tail"""
    assert [b.text for b in html_text.blocks("<head>" + page.replace("<script>", "</head><script>", 1))] == ["A&B cd e", "one", "two <3", "tail"]


def test_articles_of_pages_not_seen_in_training(model):
    rnd = random.Random(1234)
    pages = [html_text.practice_page(rnd, WORDS) for _ in range(200)]
    found = html_text.main_texts(model, [p for p, _ in pages])
    assert sum(a == b for a, (_, b) in zip(found, pages, strict=True)) >= 185


def test_gradients_match_differences():
    import numpy as np

    rng = np.random.default_rng(0)
    model = html_text.Labeller(hidden=3)
    model.start(rng)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    x, mask = html_text.padded([rng.random((n, html_text.FEATURES)) for n in (4, 2)])
    labels = (rng.random(mask.shape) > 0.5) * mask

    def loss():
        p = model.score(x.astype(np.float64), mask)
        return -((labels * np.log(p) + (1 - labels) * np.log(1 - p)) * mask).sum() / mask.sum()

    slopes = model.gradients(x.astype(np.float64), mask, labels)
    for k, at in (("a", (130, 5)), ("b", (2, 1)), ("a", (4, 10)), ("b", (132, 8)), ("out", (2,))):
        model.weights[k][at] += 1e-5
        up = loss()
        model.weights[k][at] -= 2e-5
        slope = (up - loss()) / 2e-5
        model.weights[k][at] += 1e-5
        assert abs(slope - slopes[k][at]) < 1e-5


def test_odd_pages(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "no markup at all", 0), (4, "<p" * 2000, 0), (5, "<article>" + "<p>x y z</p>" * 5000, 0), (5, "<<>&#xZ;</p></p>", 0)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    found = html_text.extract_text(pages)
    assert found.columns == ["page_id", "html", "text", "n_chars"]
    texts = [r.text for r in found.collect()]
    assert texts[0] == texts[1] == "" and len(texts[4]) > 20000
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_pages_table(spark, sf0001):
    import html
    import re

    rows = html_text.page_texts(spark, sf0001).join(spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "html"), "page_id").collect()
    inside = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", r.html.split("<article>")[1].split("</article>")[0])).split()) for r in rows]
    assert inside == [r.text for r in rows]
