"""Top-k search against all scores, and main text of pages made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from stockpilot.llm import html_text, topk_search


@pytest.mark.parametrize("at_once", [20_000, 3])
def test_nearest_equals_all_scores(spark, monkeypatch, at_once):
    monkeypatch.setattr(topk_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 64)
    values = np.round(np.random.default_rng(3).normal(size=(300, 8)) / 4, 1)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)] + [(7, values[7].tolist(), 2), (900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (None, [1.0] * 8, 1)]
    vectors = topk_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int"))
    got = sorted(map(tuple, topk_search.nearest(vectors, vectors.where("vec_id % 30 = 0")).collect()))
    whole = np.floor(values * 256).astype(int)
    expected = []
    for q in range(0, 300, 30):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert got == expected


def test_copies_of_a_vector_take_one_place(spark):
    rows = [(0, [1.0])] * 2 + [(1, [9.0])] * 7 + [(2, [8.0])] * 6 + [(i, [10.0 - i]) for i in range(3, 9)]
    vectors = topk_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1))
    got = sorted((r.rank, r.vec_id) for r in topk_search.nearest(vectors, vectors.where("vec_id = 0")).collect())
    assert got == [(i, i) for i in range(1, 6)]


def test_only_vectors_left_open_are_scored(monkeypatch):
    scored, scores = [], topk_search.SortedLists.scores
    monkeypatch.setattr(topk_search.SortedLists, "scores", lambda self, rows, query: scored.append(len(rows)) or scores(self, rows, query))
    values = np.floor(np.random.default_rng(5).normal(size=(2000, 16)) * 256)
    ids, few = np.arange(2000), np.arange(20)
    found = list(topk_search.search_block(ids, topk_search.SortedLists(values), few, values[few], np.full(20, -np.inf), 5))
    assert sum(scored) < 0.05 * 20 * 2000
    for q, near, _ in found:
        assert near.tolist() == [i for i in np.lexsort((ids, -(values @ values[q]))) if i != q][:5]


def test_few_or_no_vectors(spark):
    one = topk_search.whole_numbers(spark.createDataFrame([(0, [1.0]), (3, [0.5])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in topk_search.nearest(one, one.where("vec_id = 0")).collect()] == [(0, 1, 3, 256 * 128)]
    assert topk_search.nearest(one.limit(0), one.limit(0)).count() == 0


def test_vectors_of_other_lengths_are_no_candidates(spark):
    rows = [(0, [1.0]), (1, [2.0]), (2, [9.0, 9.0]), (3, [1.0, 0.0]), (4, [0.5]), (5, [1.0, 1.0, 1.0])]
    mixed = topk_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = topk_search.nearest(mixed, mixed.where("vec_id in (0, 2, 5)"))
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found.collect()) == [(0, 1, 1), (0, 2, 4), (2, 1, 3)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site of the day</header>
<nav><a href="/a">The one</a></nav><div class="cookie-notice">We use the cookies of the site and that is for you to know and to accept, as it is.</div>
<article><header><h1>Title &amp; more</h1></header><p>It is the first <b>part</b>
of a text<br>that is long enough to be seen as such by the rules, with &lt;signs&gt;.</p><script>var a = "<p>no</p>";</script><p>Short.</p>
<form><p>Your name</p></form></article><section id="comments"><p>I think that this is the best text of all the texts that I have read on this site.</p></section>
<aside>More of the same</aside><footer>&copy; 2024</footer></body></html>"""


def test_main_text():
    assert html_text.main_text(PAGE) == (
        "Title & more\nIt is the first part of a text that is long enough to be seen as such by the rules, with <signs>.\nShort.")


def test_page_without_article():
    page = "<body><div><a href='x'>Home</a></div><div><p>This is the story of a man who went to the sea and to the hills, and it is long.</p><p>The end</p></div></body>"
    assert html_text.main_text(page).endswith("it is long.\nThe end") and "Home" not in html_text.main_text(page)


STORY = "This is the story of a man who went to the sea and to the hills, and it is long."
RUSSIAN = "Это длинная история о человеке, который ушёл к морю и в горы, а потом вернулся домой поздно вечером."


@pytest.mark.parametrize("page, text", [
    (f'<div class="content no-sidebar"><h1>Title</h1><p>{STORY}</p></div>', f"Title\n{STORY}"),
    (f'<article><div class="has-comments"><p>{STORY}</p></div></article>', STORY),
    (f'<svg class="i"/><p>{STORY}</p>', STORY),
    (f'<a name="top"><p>{STORY}</p>', STORY),
    (f'<div><a href="/">Home</div><p>{STORY}</p>', STORY),
    (f'<div><a href="/">Home</a></div><div><p>{RUSSIAN}</p></div>', RUSSIAN),
    (f'<div class="post-header"><h1>Title</h1></div><p>{STORY}</p>', f"Title\n{STORY}"),
    (f'<div class="sidebar-page"><h1>Title</h1><p>{STORY}</p><div class="comments"><p>{STORY}</p></div></div>', f"Title\n{STORY}"),
])
def test_names_and_loose_markup_do_not_hide_the_text(page, text):
    assert html_text.main_text(f"<body>{page}</body>") == text


def test_each_rule_decides():
    listing = "Oak table 120 cm, pine chair 45 cm, birch shelf 80 cm, walnut desk 140 cm, ash bench 90 cm."
    assert html_text.main_text(f"<p>{STORY}</p><p>{listing}</p>") == STORY  # few stop words
    assert html_text.main_text(f"<p>{STORY}</p><p><a href='x'>{STORY}</a></p>") == STORY  # mostly link
    # A short block goes with its nearest decided neighbour, inside an article too.
    links = "<p><a href='x'>Read on elsewhere</a></p>"
    assert html_text.main_text(f"<article><p>{STORY}</p><p>The end</p>{links}{links}<p>More</p>{links}</article>") == f"{STORY}\nThe end"


@pytest.mark.parametrize("menu", [
    "<form><select>" + "<option value=x>Land" * 60 + "</select></form>", "<nav><ul>" + "<li class=x>Page" * 60 + "</ul></nav>", "<form>" + "<span>Field" * 60 + "</form>"])
def test_text_after_a_menu_of_unclosed_tags(menu):
    assert html_text.main_text(f"<body>{menu}<article><p>{STORY}</p></article></body>") == STORY


def test_odd_pages(spark):
    odd = [None, "", "<", "a < b", "<p", "<p>cut &am", "<!-- open", "<script>x", "<div>" * 3000 + "deep", "</p></div>text", "<a href='" + "x" * 100_000]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(odd)], "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert [texts[i] for i in range(len(odd))] == ["", "", "<", "a < b", "", "cut &am", "", "", "deep", "text", ""]
    assert html_text.extract(pages.limit(0)).count() == 0
