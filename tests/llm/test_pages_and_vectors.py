"""Main text of made-up pages, links of made-up vectors, and components."""

import random
import time

import numpy as np
import pytest

from hiring_signals.llm import main_text
from hiring_signals.llm.components import connected_components
from hiring_signals.llm.near_vectors import near_vector_groups
from hiring_signals.llm.page_blocks import blocks


def test_blocks_of_broken_markup():
    page = "<title>t</title><p>a &amp; <b>b</b>c<br>d<p>e</div><script>var x='</p>'</script><ul><li>f<li>g</ul>&nbsp;<!-- no --> h"
    assert [b.text for b in blocks(page)] == ["a & bc d", "e", "f", "g", "h"]
    assert blocks(None) == blocks("") == []


@pytest.mark.parametrize("body", ["<body><p>a</p>b", "<p>a</p>b", "<img src=x>a<p>b", "a<p>b", "</head><body>a<p>b"])
def test_head_without_an_end_tag(body):
    page = "<html><head><meta charset=utf-8><title>t</title>\n<style>p {}</style><script>x</script> " + body
    assert [b.text for b in blocks(page)] == ["a", "b"]
    assert [b.text for b in blocks("<head><title>t</title>a")] == ["a"]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p title='it's'>Hello there</p><p>we don't lose me</p><p>end</p>", ["Hello there", "we don't lose me", "end"]),
        ('<b title="5" tall">a</b> b', ["a b"]),
        ("<a href=x'y>a</a><p class = 'b>c' id=\"d>e\">f", ["a", "f"]),
        ('<p title="no end>a<p>b', ["a", "b"]),
        ("1 < 2 and a<b class='cut off", ["1 < 2 and a"]),
    ],
)
def test_quotes_in_tags(page, texts):
    assert [b.text for b in blocks(page)] == texts


@pytest.mark.parametrize("opened", ["<div>", "<div class='c{}'>", "<b>", "<b></i>", "<p><b>"])
def test_time_grows_with_nesting_in_proportion(opened):
    def seconds(depth):
        page, start = "".join(opened.format(i) + "x" for i in range(depth)), time.process_time()
        assert "x" in blocks(page)[0].text
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 30 * max(seconds(5_000), 0.01)


@pytest.fixture(scope="module")
def weights():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    return main_text.train([" ".join(draw.choices(words, k=80)) for _ in range(100)])


def test_unseen_layouts(weights):
    draw, wrong, total = random.Random(77), 0, 0
    for _ in range(150):
        page = blocks(main_text.layout(["some words of a text that goes on for a while"], draw))
        wanted = np.array([b.text.startswith(main_text.MARK) for b in page], bool)
        page = [b._replace(text=b.text.lstrip(main_text.MARK) or "-") for b in page]
        wrong += (main_text.label([page], weights)[0] != wanted).sum()
        total += len(page)
    assert wrong / total < 0.03


def test_main_text_through_spark(spark, weights):
    page = "<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title</h1><p>First  part.</p><p>Second &lt;part&gt;.</p></article><footer>&copy; x</footer></body>"
    pages = spark.createDataFrame([(1, page, 0), (2, None, 0), (3, "", 0), (1, page, 0)], "page_id long, html string, Text int")
    rows = sorted((r["page_id"], r["text"]) for r in main_text.with_main_text(pages, weights).collect())
    text = "Title First part. Second <part>."
    assert rows == [(1, text), (1, text), (2, ""), (3, "")]


# Written by hand in the manner of blogs, shops and papers; (page, main text).
PAGES = [
    (
        """<!doctype html><html><head><title>T</title></head><body><header class="site-header"><a href="/">Corner Blog</a>
        <nav><a href="/a">Archive</a> <a href="/b">About me</a></nav></header><main><article class="post"><h1>On bread</h1>
        <p>Good bread needs time, and little else.</p><p>Flour, water and salt are enough for a loaf.</p></article></main>
        <aside class="sidebar"><h3>Recent posts</h3><ul><li><a href="/1">On soup</a></li></ul></aside>
        <footer>© 2023 Corner Blog</footer></body></html>""",
        "On bread Good bread needs time, and little else. Flour, water and salt are enough for a loaf.",
    ),
    (
        """<body><div id="menu"><ul><li><a href="/">Front page</a></li><li><a href="/s">Sport</a></li></ul></div>
        <div class="cookie-banner"><p>This paper uses cookies.</p><button>Accept all</button></div>
        <div class="article-body"><h1>Bridge opens after long repairs</h1><p>The old bridge carries traffic again since Monday.
        </p><p>Repairs had taken two years, said the mayor&#39;s office.</p></div>
        <div class="comments"><h2>2 comments</h2><div class="comment"><p>About time!</p></div></div>
        <div class="footer"><a href="/i">Imprint</a></div></body>""",
        "Bridge opens after long repairs The old bridge carries traffic again since Monday. "
        "Repairs had taken two years, said the mayor's office.",
    ),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_main_text_of_pages_written_by_hand(weights, page, text):
    found = blocks(page)
    assert " ".join(b.text for b, main in zip(found, main_text.label([found], weights)[0]) if main) == text


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_vector_links_equal_brute_force(spark):
    numbers = np.random.default_rng(4)
    centres = numbers.standard_normal((40, 16))
    vectors = [centres[i % 40] + numbers.standard_normal(16) * (0.08 if i < 200 else 1) for i in range(300)]
    vectors += [vectors[0]] * 30
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(800 + i, [1.0, 0.001 * i]) for i in range(3)]  # of another length
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8), (904, []), (None, [1.0] * 16)]
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v").collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    degree = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    links = {r["vec_id"]: r["n_links"] for r in got}
    assert len(got) == len(rows)
    assert [links[i] for i in range(330)] == degree.tolist()
    assert [links[i] for i in range(800, 803)] == [2, 2, 2]
    assert all(links[i] == 0 for i in range(900, 905))
    empty = spark.createDataFrame([], "vec_id long, v array<double>")
    assert near_vector_groups(empty, "vec_id", "v").collect() == []


def test_links_between_tight_clusters(spark):
    """Every vector has more near neighbours in its own cluster than a list holds."""
    numbers = np.random.default_rng(5)
    vectors = []
    for pair in range(6):
        a, b = np.linalg.qr(numbers.standard_normal((32, 2)))[0].T
        for centre in (a, 0.96 * a + 0.28 * b):
            vectors += [centre + numbers.standard_normal(32) * 0.002 for _ in range(90)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v").collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (179, i // 180 * 180) for i in range(1080)}
