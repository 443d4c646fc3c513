"""Web pages as sequences of text blocks with the tags around them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Markup that ends a block of text; other elements stand inside a line.
BREAKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol option p pre section "
    "select summary table tbody td textarea tfoot th thead title tr ul video audio".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template svg head title select textarea iframe object".split())
# Anything else, text included, ends a head whose end tag is left out.
IN_HEAD = frozenset("html head title base link meta style script noscript template noframes basefont bgsound".split())
RAW = re.compile(r"</(script|style|textarea|title|noscript|template|iframe)\b[^>]*>", re.I)
# A new element of these kinds ends an open one of the same set.
SIBLINGS = {name: names for names in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in names}

# A quote opens a value only behind "=", elsewhere it is part of a name.  A tag may be cut off by the end of the page.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*|))*+"""
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PATH_SIZE = 192


class Hashed(dict):
    """Position of a name or word in a hashed vector."""

    def __init__(self, size: int) -> None:
        super().__init__()
        self.size = size

    def __missing__(self, name: str) -> int:
        value = crc32(name.encode("utf-8", "replace")) % self.size
        if len(self) < 200_000:
            self[name] = value
        return value


PATHS = Hashed(PATH_SIZE)


class Block(NamedTuple):
    text: str
    path: int  # one bit for each hashed tag and name around the text
    linked: int  # characters of the text inside links


def names_of(tag: str, attributes: str) -> tuple[str, ...]:
    """A tag and the words of its class, id and role, in lower case."""
    if not attributes:
        return (tag,)
    found = (a or b or c for a, b, c in NAMES.findall(attributes))
    return (tag, *(part.lower() for value in found for part in PARTS.findall(value)))


def blocks(html: str | None) -> list[Block]:
    """Blocks of visible text in page order.

    Character references are decoded, white space runs are one space, and blank
    blocks are left out.  Unclosed and stray tags are tolerated: an end tag closes
    what is open inside its element and has no effect without one.  The time grows with
    the page's length, however deep its elements are nested.
    """
    out: list[Block] = []
    open_tags: list[tuple[str, list[int]]] = []
    open_breaks: list[int] = []  # places of elements that end a block
    open_names: Counter = Counter()  # tags, and hashed names
    text: list[str] = []
    linked = hidden = path = 0

    def flush() -> None:
        nonlocal linked
        if text:
            line = " ".join(unescape("".join(text)).split())
            if line:
                out.append(Block(line, path, linked))
            text.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal hidden, path
        while len(open_tags) > depth:
            tag, names = open_tags.pop()
            hidden -= tag in HIDDEN
            open_names[tag] -= 1
            for name in names:
                open_names[name] -= 1
                if not open_names[name]:
                    path &= ~(1 << name)
            if tag in BREAKS:
                open_breaks.pop()

    def leave_head() -> None:
        if open_tags and open_tags[-1][0] == "head":
            close(len(open_tags) - 1)

    at, html = 0, html or ""
    while match := MARKUP.search(html, at):
        if hidden and html[at : match.start()].strip():
            leave_head()
        if not hidden and match.start() > at:
            text.append(html[at : match.start()])
            if any(tag == "a" for tag, _ in open_tags[-3:]):
                linked += match.start() - at
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if hidden and not match[1] and tag not in IN_HEAD:
            leave_head()
        if tag in BREAKS:
            flush()
        elif tag == "br":
            text.append(" ")
        if match[1]:
            if open_names[tag]:
                while open_tags[-1][0] != tag:
                    close(len(open_tags) - 1)
                close(len(open_tags) - 1)
        elif tag not in VOID and not match[3].endswith("/"):
            if tag in SIBLINGS and open_tags and open_tags[-1][0] in SIBLINGS[tag]:
                close(len(open_tags) - 1)
            elif tag in BREAKS:  # a block ends an open paragraph
                if open_breaks and open_tags[open_breaks[-1]][0] == "p":
                    close(open_breaks[-1])
            names = [PATHS[name] for name in names_of(tag, match[3])]
            if tag in BREAKS:
                open_breaks.append(len(open_tags))
            open_tags.append((tag, names))
            open_names.update([tag, *names])
            for name in names:
                path |= 1 << name
            hidden += tag in HIDDEN
            if tag in ("script", "style", "textarea", "title", "noscript", "template", "iframe"):
                end = next((m for m in RAW.finditer(html, at) if m[1].lower() == tag), None)
                at = end.start() if end else len(html)
    if hidden and html[at:].strip():
        leave_head()
    if not hidden:
        text.append(html[at:])
    flush()
    return out
