"""Main texts of hand-written pages, held-out layouts and the decoding of contradictory nodes."""

from __future__ import annotations

import random

import numpy as np

from hashvault.llm import html_text

PAGE = """<!doctype html><html><head><title>No &amp; no</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="a">One</a><li><a href="b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies. <button>Fine</button></div>
<article><h1>The  title &lt;1&gt;</h1><p>First <b>bold</b>
 line<br>goes on&nbsp;here, with a <a href="x">link</a> in it.<p>Second paragraph, not closed.
<script>var x = "<p>no</p>";</script><ul><li>item one</li><li>item two</li></ul>
<div class="comments"><h3>Comments</h3><div class="comment"><p>I like this article a lot, thank you.</p></div></div></article>
<aside class="sidebar"><h3>More</h3><p>Read this too.</p></aside><form><label>Search</label><input></form>
<footer>&copy; somebody</footer></body></html>"""


def test_the_article_without_what_stands_around_it(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (4, "<article><p>Only this.", None), (None, "<<p <![x", "x")]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    out = {r.page_id: r for r in html_text.extract(pages, ["page_id"]).collect()}
    assert out[1].text == "\n".join(["The title <1>", "First bold line goes on here, with a link in it.",
                                     "Second paragraph, not closed.", "item one", "item two"])
    assert out[1].n_chars == len(out[1].text)
    assert out[2].text == out[3].text == "" and out[4].text == "Only this."
    assert html_text.extract(pages.limit(0), ["page_id"]).count() == 0


def test_silent_elements_without_an_end_tag():
    runs = lambda html: [t for t in html_text.Page(html).texts if t]
    assert runs("<head><meta charset=x><title>no</title><noscript><img></noscript><body><p>one<p>two") == ["one", "two"]
    assert runs("<head><title>no</title>\n<p>one</p>") == runs("<head><title>no</title>one") == ["one"]
    for tag in ("svg", "canvas", "object", "template"):
        assert runs(f"<div><{tag}><g>no</g></div><p>one</p>") == ["one"]
        assert runs(f"<p>one <span><{tag}>no</span> two</p>") == ["one two"]
        assert runs(f"<div><{tag}><section>no</section></b>no</{tag}>one</div>") == ["one"]
    assert runs("<div><svg><path d=x>no<p>one</p></div>") == ["one"]
    assert runs("<div><svg><path/><foreignObject><p>no</p></foreignObject>no</svg>one</div>") == ["one"]


def test_held_out_layouts():
    rng, trees, right, total = random.Random(123), html_text.trained(), 0, 0
    for _ in range(100):
        page = html_text.Page(html_text.made_up_page(rng))
        wanted, runs = np.array(["§" in t for t in page.texts]), np.array([bool(t) for t in page.texts])
        page.texts = [t.replace("§", "") for t in page.texts]
        kept = html_text.decode(page.parent, trees.chance(page.features()))
        right, total = right + ((kept == wanted) & runs).sum(), total + runs.sum()
    assert right / total > 0.98


def test_nothing_is_kept_inside_a_dropped_node():
    rng = np.random.default_rng(1)
    for _ in range(50):
        parent = [-1, *(int(rng.integers(0, i)) for i in range(1, 30))]
        kept = html_text.decode(parent, rng.random(30))
        assert all(kept[parent[i]] for i in range(1, 30) if kept[i])
    assert html_text.decode([-1, 0, 1], np.array([0.5, 0.4, 0.99])).all()
    assert html_text.decode([-1, 0, 1], np.array([0.5, 0.01, 0.9])).tolist() == [True, False, False]
