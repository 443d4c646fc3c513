"""HTML to text: the documented cases, run through Spark and through the helper directly."""

import tracemalloc

import pyarrow as pa
import pytest

from hiring_signals.functions.text import _clean_html_batch, clean_html, html_to_text

CASES = [
    ("Acme<p> Second line <p>", "Acme\nSecond line"),
    ('See <a href="x">site</a> now', "See\nsite\nnow"),
    ("It&#x27;s A &amp; B", "It's A & B"),
    ("use &lt;b&gt;bold&lt;/b&gt; now", "use\nbold\nnow"),
    ("a &amp;amp; b", "a & b"),
    ('<script>var t="</p>";</script>x<!-- c -->', "x"),
    ("<style>p {color: red}</style>Body", "Body"),
    ("a <i>b</i> c", "a\nb\nc"),
    ("<pre><code>x = 1\n  y = 2</code></pre>", "x = 1\ny = 2"),
    ("&#x2F;jobs&#x2F; &quot;q&quot;", '/jobs/ "q"'),
    ("join our R&D", "join our R&D"),
    ("x &foo; y", "x &foo; y"),
    ("", ""),
    (None, ""),
]


@pytest.mark.parametrize("raw,want", CASES)
def test_helper(raw, want):
    assert clean_html(raw) == want


def test_through_spark(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, body string")
    got = {r["i"]: r["t"] for r in df.select("i", html_to_text(df["body"]).alias("t")).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES)}


def test_few_bodies_are_held_as_strings():
    bodies = pa.array([f"<p>{i} {'word ' * 1000}" for i in range(3000)] + [None])
    tracemalloc.start()
    try:
        cleaned = _clean_html_batch.func(bodies)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [text.split(" ")[0] for text in cleaned.to_pylist()] == [*map(str, range(3000)), ""]
    assert peak < 4 << 20  # of 15 MB
