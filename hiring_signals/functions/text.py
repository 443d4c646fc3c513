"""Text primitives shared by the extractors, with Unicode-aware classes.

Word characters are Unicode letters, digits and '_'.  White space is the
set of characters that split a text into words and that stripping removes.
"""

from __future__ import annotations

import html
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# White-space characters, as code points: tab, line feed, vertical tab, form feed,
# carriage return, the four information separators U+001C-U+001F, space, next line,
# no-break space, ogham space mark, U+2000-U+200A, line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WS = f"[{WHITE_SPACE}]"
NON_WS = f"[^{WHITE_SPACE}]"

WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"


def strip_ws(col: Column) -> Column:
    """Remove white space from both ends of a string."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+\\z", "")


def words(col: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(col, F.lit(f"{NON_WS}+"), 0)


def word_count(col: Column) -> Column:
    """Number of white-space separated words; 0 for null or empty text."""
    return F.coalesce(F.regexp_count(col, F.lit(f"{NON_WS}+")), F.lit(0)).cast("int")


def first_line(col: Column) -> Column:
    """Text before the first line feed (the whole text when there is none)."""
    return F.substring_index(col, "\n", 1)


# ---------------------------------------------------------------------------
# HTML to plain text.  Spark has no entity decoder or HTML tokenizer, so this
# one step runs as an Arrow UDF over the standard library.
# ---------------------------------------------------------------------------

# Elements whose content is program text or styling, not prose.
_HIDDEN_ELEMENTS = ("script", "style")


class _TextCollector(HTMLParser):
    """Collects text nodes; every tag, comment or declaration ends the current node."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[str] = []
        self._buffer: list[str] = []
        self._hidden_depth = 0

    def _flush(self) -> None:
        if self._buffer:
            if not self._hidden_depth:
                self.nodes.append("".join(self._buffer))
            self._buffer = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag in _HIDDEN_ELEMENTS:
            self._hidden_depth += 1

    def handle_startendtag(self, tag, attrs):
        self._flush()

    def handle_endtag(self, tag):
        self._flush()
        if tag in _HIDDEN_ELEMENTS and self._hidden_depth:
            self._hidden_depth -= 1

    def handle_data(self, data):
        self._buffer.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()
        if data.upper().startswith("CDATA["):
            self.nodes.append(data[len("CDATA[") :])


def clean_html(raw: str | None) -> str:
    """Plain text lines of an HTML fragment.

    Entities are decoded first, so escaped markup becomes markup; then tags are
    removed, each tag ending a line; comments, scripts and styles are dropped;
    lines are stripped and blank ones removed.
    """
    if not raw:
        return ""
    parser = _TextCollector()
    parser.feed(html.unescape(raw))
    parser.close()
    parser._flush()
    text = "\n".join(parser.nodes)
    return "\n".join(line.strip() for line in text.splitlines() if line.strip())


_HELD_BODIES = 200  # as Python strings at a time; a batch has thousands, and some are very long


@arrow_udf(StringType())
def _clean_html_batch(bodies: pa.Array) -> pa.Array:
    parts = [bodies.slice(start, _HELD_BODIES) for start in range(0, len(bodies), _HELD_BODIES)]
    return pa.concat_arrays([pa.array([], pa.string()), *(pa.array([clean_html(x) for x in part.to_pylist()], pa.string()) for part in parts)])


# Declared non-deterministic only so the optimizer keeps the Python step where the
# plan puts it: after the cheap filters, evaluated once, and never pushed into a
# filter below them (which would also evaluate it a second time).
_clean_html_placed = _clean_html_batch.asNondeterministic()


def html_to_text(col: Column) -> Column:
    """Plain text of an HTML body (null or empty gives '')."""
    return _clean_html_placed(col)
