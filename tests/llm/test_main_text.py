import itertools

import numpy as np
import pytest

from wattscore.llm.main_text import _Forest, extract_main_text, main_texts, train
from wattscore.llm.page_examples import example_pages
from wattscore.llm.page_tree import read_page

# Pages made up for the test, each with its main text.
PAGES = [
    ("""<!doctype html><html><head><title>No</title><script>if (a < b) document.write("<p>no</p>")</script></head><body class="single">
     <header class="site-header"><h1><a href="/">The Daily</a></h1><nav><a href="/a">Home</a> <a href="/b">News</a></nav></header>
     <div id="cookie-consent"><p>We use cookies. Accept them, please.</p><button>OK</button></div>
     <main><article class="post"><h1>A   title &amp; more</h1><p>First <b>bold</b>
     line.<br>Second line.</p><p>Short.</p><div class="ad-slot"><p>Buy now, it is cheap!</p></div><ul><li>One thing</li><li>Two things</ul></article>
     <section id="comments"><h3>2 comments</h3><article><p>I do not agree with this at all, sorry.</p></article><article><p>Neither do I.</p></article></section></main>
     <aside class="sidebar"><h3>Popular</h3><ul><li><a href="/c">Other story</a></li></ul></aside><footer>&copy; 2020 The Daily. All rights reserved.</footer></body></html>""",
     "A title & more\nFirst bold line. Second line.\nShort.\nOne thing\nTwo things"),
    ("""<div class="menu"><ul><li><a href=/>Start</a><li><a href=/x>Archive</a></ul></div>
     <div class="entry-content"><h2>Results</h2><p>The trial went well, and all took part. It ends soon.
     <p>More will follow.<table><tr><td>Group<td>Mean<tr><td>A<td>4.5</table></div>
     <div class="newsletter"><form action=/s><p>Get our letter every week.</p><input name=mail><button>Subscribe</button></form></div>
     <div class="footer">Contact us. <a href=/i>Imprint</a></div>""",
     "Results\nThe trial went well, and all took part. It ends soon.\nMore will follow.\nGroup\nMean\nA\n4.5"),
    ("<p>Only a paragraph, with some text in it.</p><p>And another one.</p>", "Only a paragraph, with some text in it.\nAnd another one."),
]


@pytest.fixture(scope="module")
def model():
    return train(example_pages())


def test_main_text_of_given_pages(model):
    for html, text in PAGES:
        assert main_texts([html], model) == [text]


def test_held_out_pages(model):
    """Pages of other layouts than those learned from; the marks tell their main text."""
    pages = example_pages(300, seed=77)
    read = [read_page(html) for html in pages]
    right = total = 0
    for page, found in zip(read, main_texts(pages, model)):
        label = []
        for attributes, parent in zip(page.attributes, page.parents):
            label.append('data-main="1"' in attributes or "data-main" not in attributes and parent >= 0 and label[parent])
        wanted = "\n".join(text for block, text in page.texts if label[block])
        right, total = right + (found == wanted), total + 1
    assert right / total > 0.93


def test_marginals_equal_sums_over_all_labellings():
    pick = np.random.default_rng(5)
    html = "<div class=a><p>x<p>y</div><ul><li>z</ul>t"
    forest = _Forest([read_page(html), read_page("")], features := {}, learn=True)
    weights, pairs = pick.normal(size=len(features)), pick.normal(size=(2, 2, 2))
    speaks = np.bincount(forest.node, weights[forest.feature] * forest.voice, len(forest.parent))
    total, main = 0, np.zeros(len(forest.parent))
    for labels in itertools.product((0, 1), repeat=len(forest.parent)):
        score = sum(speaks[k] * y + (pairs[forest.kind[k], labels[p], y] if p >= 0 else 0) for k, (y, p) in enumerate(zip(labels, forest.parent)))
        total, main = total + np.exp(score), main + np.exp(score) * np.array(labels)
    assert np.allclose(forest.marginals(weights, pairs)[0], main / total)


@pytest.mark.parametrize("html,texts", [
    ("", []), ("plain &lt;b&gt; &notin; text", ["plain <b> ∉ text"]), ("a < b and <3, </ >c", ["a < b and <3, c"]),
    ("<p>a<!-- <p>no --><!-->b<!-- open <p>no", ["ab"]), ("<p title='a>b' data-x=\"<p>\">x</P></p></p>y", ["x", "y"]),
    ("<textarea><p>no</textarea><svg><text>no</text></svg>yes<script>no", ["yes"]), ("<li>a<ul><li>b<li>c</ul><li>d", ["a", "b", "c", "d"]),
    ("<a href=\"x>a<p>b", ["a", "b"]), ("<div>" * 3000 + "deep", ["deep"]), ("x" * 10 ** 6, ["x" * 10 ** 6]), ("<" * 10 ** 5, ["<" * 10 ** 5]),
])
def test_odd_markup(html, texts):
    assert [text for _, text in read_page(html).texts] == texts


def test_odd_rows(spark, model):
    rows = [(1, "u", PAGES[0][0]), (1, "u", PAGES[0][0]), (None, None, None), (2, None, ""), (3, "v", "<p>Long text.</p>" * 20000), (4, "w", "<nav><a href=x>Home</a></nav>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string").repartition(2)
    found = sorted(((r.page_id, r.url, r.text) for r in extract_main_text(pages, model).collect()), key=repr)
    assert found == sorted([(1, "u", PAGES[0][1])] * 2 + [(None, None, ""), (2, None, ""), (3, "v", "\n".join(["Long text."] * 20000)), (4, "w", "")], key=repr)
    assert extract_main_text(pages.limit(0), model).collect() == []
