"""Main text of web pages: exact marginals, odd markup, and pages the model has not seen."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from blotter.llm import page_text
from conftest import prose


def page(seed: int, article: str = "article") -> tuple[str, str]:
    """A made-up page and its main text."""
    parts = [prose(seed * 9 + k, 3 + 40 * k) + "." for k in range(4)]
    menu = "".join(f'<li><a href="/{k}">{prose(k, 1)}</a>' for k in range(5))
    html = (f"<!DOCTYPE html><html><head><title>{parts[0]}</title><script>if (a<b) track('</p>')</script></head><body>"
            f"<nav><ul>{menu}</ul></nav><div class='top-ad'>{prose(seed, 9)}.</div><{article}><h1>{parts[0]}</h1>"
            f"<p>{parts[1]} caf&eacute; &amp;\n <b>x</b>y<br>z<p>{parts[2]}</p><p>{parts[3]}</p></{article}>"
            f"<footer>&copy; {prose(seed, 2)}</footer></body></html>")
    return html, f"{parts[0]} {parts[1]} café & xy z {parts[2]} {parts[3]}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, page(k)[0]) for k in range(60)] + [(900, None), (901, "")]
    return page_text.train_page_model(spark.createDataFrame(rows, "page_id long, html string"))


def test_unseen_pages(spark, model):
    made = {k: page(k, "article" if k % 2 else "div") for k in range(100, 140)}  # half of them do not name the article
    odd = {900: None, 901: "", 902: "<", 903: made[101][0][:1200], 904: "<div>" * 20_000, 905: "a" * 2_000_000}
    rows = [(k, h, "u", k) for k, h in [*((k, m[0]) for k, m in made.items()), *odd.items()]]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, root long")
    got = {r["page_id"]: r for r in page_text.extract_text(pages, model).collect()}
    assert all(got[k]["text"] == text and got[k]["n_chars"] == len(text) for k, (_, text) in made.items())
    assert [got[k]["text"] for k in (900, 901, 904)] == ["", "", ""] and got[903]["text"] in made[101][1]
    assert page_text.extract_text(pages.limit(0), model).count() == 0


def test_parts_named_as_something_else_are_left_out(model):
    words = "Made up for this test, with enough words to look like an article."
    html = (f"<form><main><p>{words}</p><aside>{words}</aside><div class='cookieNotice'>{words}</div></main>"
            f"<div id=comments>{f'<div><p>{words}</p></div>' * 80}</div></form>")
    assert page_text.content_texts([page_text.PageTree(html)], model) == [words]


def test_marginals_equal_the_sum_over_all_labellings():
    draw = np.random.default_rng(2)
    model = page_text.TreeModel(draw.normal(size=len(page_text.FEATURES)), draw.normal(size=(3, 2, 2)))
    parent = np.array([-1, 0, 0, 1, 1, 2, -1, 6])
    forest = page_text.Forest(parent, draw.integers(0, 2, (8, len(page_text.FEATURES))).astype(float))
    kind = model.kinds(forest)
    total, on = 0.0, np.zeros(8)
    for labels in product((0, 1), repeat=8):
        score = np.exp(sum((forest.features[k] @ model.unary) * y for k, y in enumerate(labels)) + sum(
            model.pair[kind[k], labels[p], labels[k]] for k, p in enumerate(parent) if p >= 0))
        total, on = total + score, on + score * np.array(labels)
    assert np.allclose(model.marginals(forest)[0], on / total)


def test_without_training_pages(spark):
    none = spark.createDataFrame([], "html string")
    assert (page_text.train_page_model(none).unary == page_text.prior_model().unary).all()
