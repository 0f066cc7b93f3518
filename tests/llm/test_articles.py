"""Articles of web pages, on pages the model has not seen. All pages are made up for the tests."""

from __future__ import annotations

from farebox.llm.articles import article_text, default_model, extract
from farebox.llm.page_blocks import leaf_blocks
from farebox.llm.page_layouts import labelled_pages


def test_held_out_layouts():
    model = default_model()
    pages = labelled_pages(300, seed=12345)
    right = sum(set(article_text(html, model).split("\n")) - {""} == kept for html, kept in pages)
    assert right >= 0.93 * len(pages)


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a = "</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav><div class="ad">Buy this now, it is good.</div>
<article><h1>A  title&amp;more</h1><p><b>Opening<br>words &lt;b&gt; &eacute;<p>Short.</p><p>Then a <a href="/x">linked</a> word,
and&nbsp;more of it.</p><!-- <p>no</p> --><form><p>Your mail</p><button>Send</button></form></article>
<section id="comments"><div class="comment"><p>I liked to read this a lot, thank you.</p></div></section>
<footer>&copy; 2020 Nobody</footer>"""
ARTICLE = "A title&more\nOpening words <b> é\nShort.\nThen a linked word, and more of it."


def test_page():
    assert article_text(PAGE, default_model()) == ARTICLE


def test_broken_markup():
    for html in ("<![odd[ x ]]>", "<!-- never closed <p>x", "<script>never closed", "</p></div></p>", "a < b <3 <", "<p <b>x</b>", "<a><a></table>"):
        leaf_blocks(html)
    assert [t for t, _ in leaf_blocks("<ul><li>a<li>b <ul><li>c</ul> d</ul><div>e<svg><title>no</title></svg>f</div>")] == ["a", "b", "c", "d", "ef"]


def test_odd_rows(spark):
    long = "<article>" + "<p>One more sentence of a very long page.</p>" * 20000 + "</article>"
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (3, "v", "", ""), (4, "w", " \n ", ""), (None, "l", long, "")]
    got = extract(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()
    want = [(1, "u", ARTICLE)] * 2 + [(2, None, ""), (3, "v", ""), (4, "w", ""), (None, "l", "\n".join(["One more sentence of a very long page."] * 20000))]
    assert [tuple(r) for r in got] == [(*w, len(w[2])) for w in want]
    assert extract(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []
