"""Main text of web pages by a recurrent labeller of blocks.

A bidirectional LSTM reads the blocks of a page from both ends and decides for
each one whether it belongs to the article, knowing all that stands around it.
It sees the tags and names around a block and its words, both as hashed vectors.

Nobody has labelled the pages.  The network learns from layouts whose parts are
known: texts of a bounded sample of pages are dealt into articles, menus, notices,
sidebars, comments and so on, under the names that sites give to these parts.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from html import escape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hiring_signals.llm.columns import add_columns
from hiring_signals.llm.page_blocks import PATH_SIZE, Block, Hashed, blocks

WORD_SIZE, HIDDEN = 32, 24
INPUTS = PATH_SIZE + WORD_SIZE + 6
SAMPLE = 200  # pages whose texts fill the layouts
STEPS, PAGES = 220, 24  # training steps and layouts in each
MARK = "\ue000"  # a private character, which texts do not hold
BATCH_CELLS = 1 << 15  # blocks, with padding, labelled at once

# Elements that hold each part of a page: tag, and class or id if any.
PLACES = {
    "menu": "nav|header|ul.menu|div.navbar|div.navigation|div#nav|ul.nav-links|div.breadcrumbs|div.topbar|div#menu|div.site-header|div.pagination|nav.breadcrumb",
    "notice": "div.cookie-notice|div.banner|div.alert|div#consent|section.notice|div.gdpr|div.popup|div.paywall|div.modal|p.notice|div.cookie-banner",
    "advert": "div.ad|div.advert|aside.sponsored|div.promo|div#ads|ins.adsbygoogle|div.advertisement|section.promotion|div.sponsor|p.ad",
    "side": "aside|div.sidebar|div#sidebar|aside.widget|div.related|section.recommended|div.tags|div.share|div.social|ul.related-posts|div.author-box|div.most-read|div.trending",
    "form": "form|form.newsletter|form#search|div.subscribe|form.signup|div.login",
    "comments": "section.comments|div#comments|div.comment-list|ol.commentlist|div.discussion|ul.replies|section#responses|div.reader-comments|div.comments-area",
    "footer": "footer|div.footer|div#footer|div.copyright|div.legal|footer.site-footer|div.colophon",
}
ARTICLES = "article|main|div.content|div.post|div.article-body|div#content|section.entry|div.entry-content|div.story|main#main|td.text|div.post-body|div|section|body"
PHRASES = {
    "menu": "Home|About|Contact|News|Products|Log in|Next|Previous|Skip to content",
    "notice": "We use cookies.|Accept all|This site uses cookies to improve your visit.|Subscribers only",
    "advert": "Advertisement|Sponsored|Buy now|Special offer",
    "side": "Related articles|Share|Most read|Tags|Read more|Follow us",
    "form": "Search|Your email|Subscribe|Sign up|Password",
    "comments": "Comments|Reply|Leave a comment|2 replies|says:",
    "footer": "© 2024|All rights reserved.|Privacy policy|Terms of use|Imprint",
}


def element(place: str, inside: str) -> str:
    tag, mark, name = place.partition("." if "." in place else "#")
    attribute = f' {"class" if mark == "." else "id"}="{name}"' if mark else ""
    return f"<{tag}{attribute}>{inside}</{tag}>"


def layout(texts: list[str], draw: random.Random) -> str:
    """A page of parts whose kind is known; each block of the article begins with MARK."""

    def words(least: int, most: int) -> str:
        text = draw.choice(texts).split()
        start = draw.randrange(max(1, len(text) - least))
        return escape(" ".join(text[start : start + draw.randint(least, most)])) + draw.choice([".", ""])

    def part(kind: str) -> str:
        place = draw.choice(PLACES[kind].split("|"))
        phrases = PHRASES[kind].split("|")
        some = lambda: draw.choice(phrases) if draw.random() < 0.5 else words(1, 9)
        if kind in ("menu", "side", "footer") and draw.random() < 0.7:
            items = "".join(f'<li><a href="/">{some()}</a></li>' for _ in range(draw.randint(1, 10)))
            inside = items if place.startswith(("ul", "ol")) else f"<ul>{items}</ul>"
        elif kind == "comments":
            tag = draw.choice(["div", "article", "li", "p"])
            inside = some() + "".join(f'<{tag} class="comment"><p>{words(3, 60)}</p></{tag}>' for _ in range(draw.randint(1, 6)))
        elif kind == "form":
            inside = f"<label>{some()}</label><input><button>{some()}</button>"
        else:
            inside = words(4, 40) if draw.random() < 0.5 else f"<p>{some()}</p>" * draw.randint(1, 2)
        return element(place, inside)

    def article() -> str:
        pieces = [f"<h1>{MARK}{words(2, 12)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 14)):
            tag = draw.choice(["p"] * 12 + ["h2", "blockquote", "pre", "li", "div", "td"])
            piece = f"<{tag}>{MARK}{words(1, 120)}</{tag}>"
            piece = {"li": f"<ul>{piece}</ul>", "td": f"<table><tr>{piece}</tr></table>"}.get(tag, piece)
            if tag == "p" and draw.random() < 0.2:
                piece = piece.replace(MARK, f"<b>{MARK}", 1).replace("</p>", "<br>")
            pieces.append(piece)
            if draw.random() < 0.06:
                pieces.append(part(draw.choice(["advert", "side", "form", "notice"])))
        inside = "".join(pieces)
        return element(draw.choice(ARTICLES.split("|")), inside)

    before = [part(draw.choice(["menu", "menu", "notice", "advert", "side", "form"])) for _ in range(draw.randint(0, 4))]
    after = [part(draw.choice(["comments", "comments", "side", "advert", "form", "notice"])) for _ in range(draw.randint(0, 4))]
    inside = "".join([*before, article() if draw.random() < 0.97 else "", *after, part("footer") if draw.random() < 0.8 else ""])
    return f"<html><body>{element(draw.choice(['div.wrapper', 'div#page', 'div', 'div.container']), inside) if draw.random() < 0.4 else inside}</body></html>"


WORDS = Hashed(WORD_SIZE)


def vectors(page: list[Block]) -> np.ndarray:
    """One row of inputs for each block of a page."""
    rows = np.zeros((len(page), INPUTS), np.float32)
    paths = np.frombuffer(b"".join(block.path.to_bytes(PATH_SIZE // 8, "little") for block in page), np.uint8)
    rows[:, :PATH_SIZE] = np.unpackbits(paths, bitorder="little").reshape(len(page), PATH_SIZE)
    for i, block in enumerate(page):
        row, words = rows[i], block.text.split(" ")
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount([WORDS[word] for word in words], minlength=WORD_SIZE) / len(words)
        size = len(block.text)
        row[-6:] = (
            min(1.0, np.log1p(size) / 8),
            min(1.0, block.linked / size),
            block.text[-1] in ".!?:;",
            i / len(page),
            len(words) < 5,
            1,
        )
    return rows


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array by block and page, and whether each place holds a block."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), INPUTS), np.float32)
    there = np.zeros((longest, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], there[: len(page), i] = page, 1
    return x, there


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_on(x: np.ndarray, there: np.ndarray, weights: dict, side: str, learn: bool = False) -> tuple[np.ndarray, list]:
    """States of an LSTM after each block, and to ``learn`` what its gradient needs.

    Places without a block reset the state, so the backward reader starts at each
    page's own end.
    """
    inputs = x @ weights[f"x{side}"] + weights[f"b{side}"]
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)) if side == "f" else reversed(range(len(x))):
        gates = inputs[t] + h @ weights[f"h{side}"]
        enter, forget, out = np.split(sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        new, before, seen = np.tanh(gates[:, 3 * HIDDEN :]), c, h
        c = (forget * c + enter * new) * there[t]
        h = out * np.tanh(c) * there[t]
        states[t] = h
        if learn:
            kept.append((t, enter, forget, out, new, before, seen, c))
    return states, kept


def read_back(x: np.ndarray, there: np.ndarray, weights: dict, side: str, kept: list, wanted: np.ndarray) -> dict:
    """Gradients of one reader's weights from the gradients of its states."""
    dz = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    dh_next = dc_next = np.zeros((x.shape[1], HIDDEN), np.float32)
    dh_weights = np.zeros_like(weights[f"h{side}"])
    for t, enter, forget, out, new, before, seen, c in reversed(kept):
        dh, tanh = (wanted[t] + dh_next) * there[t], np.tanh(c)
        dc = (dh * out * (1 - tanh**2) + dc_next) * there[t]
        dz[t] = np.concatenate(
            [dc * new * enter * (1 - enter), dc * before * forget * (1 - forget), dh * tanh * out * (1 - out), dc * enter * (1 - new**2)],
            axis=1,
        )
        dh_weights += seen.T @ dz[t]
        dh_next, dc_next = dz[t] @ weights[f"h{side}"].T, dc * forget
    flat = dz.reshape(-1, 4 * HIDDEN)
    return {f"x{side}": x.reshape(-1, INPUTS).T @ flat, f"h{side}": dh_weights, f"b{side}": flat.sum(axis=0)}


def train(texts: list[str], steps: int = STEPS, seed: int = 11) -> dict[str, np.ndarray]:
    """Weights of a labeller that has learnt from layouts filled with ``texts``."""
    draw, numbers = random.Random(seed), np.random.default_rng(seed)
    shapes = {"xf": (INPUTS, 4 * HIDDEN), "xb": (INPUTS, 4 * HIDDEN), "hf": (HIDDEN, 4 * HIDDEN), "hb": (HIDDEN, 4 * HIDDEN)}
    weights = {name: (numbers.standard_normal(shape) * 0.15).astype(np.float32) for name, shape in shapes.items()}
    weights |= {"bf": np.zeros(4 * HIDDEN, np.float32), "bb": np.zeros(4 * HIDDEN, np.float32)}
    weights |= {"out": (numbers.standard_normal((2 * HIDDEN, 1)) * 0.15).astype(np.float32), "bias": np.zeros(1, np.float32)}
    first = {name: np.zeros_like(value) for name, value in weights.items()}
    second = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        pages = [page for page in (blocks(layout(texts, draw)) for _ in range(PAGES)) if page]
        wanted = [np.array([block.text.startswith(MARK) for block in page], np.float32) for page in pages]
        pages = [[block._replace(text=block.text.lstrip(MARK) or "-") for block in page] for page in pages]
        x, there = padded([vectors(page) for page in pages])
        y = np.zeros_like(there)
        for i, labels in enumerate(wanted):
            y[: len(labels), i, 0] = labels
        forward, kept_f = read_on(x, there, weights, "f", learn=True)
        backward, kept_b = read_on(x, there, weights, "b", learn=True)
        both = np.concatenate([forward, backward], axis=2)
        error = (sigmoid(both @ weights["out"] + weights["bias"]) - y) * there / there.sum()
        back = error @ weights["out"].T
        slopes = {"out": both.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, 1), "bias": error.sum(axis=(0, 1))}
        slopes |= read_back(x, there, weights, "f", kept_f, back[:, :, :HIDDEN])
        slopes |= read_back(x, there, weights, "b", kept_b, back[:, :, HIDDEN:])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, slope in slopes.items():  # Adam
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope**2 - second[name])
            weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return weights


def label(pages: list[list[Block]], weights: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Whether each block of each page belongs to the main text."""
    labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    while order:
        longest = len(pages[order[-1]])
        chosen = order[-max(1, BATCH_CELLS // longest) :]
        del order[-len(chosen) :]
        x, there = padded([vectors(pages[i]) for i in chosen])
        both = np.concatenate([read_on(x, there, weights, side)[0] for side in "fb"], axis=2)
        main = (both @ weights["out"] + weights["bias"])[:, :, 0] > 0
        for column, i in enumerate(chosen):
            labels[i] = main[: len(pages[i]), column]
    return labels


def learn_labeller(pages: DataFrame, html: str = "html", sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Train on layouts filled with texts of ``sample`` different pages, chosen by a hash of their content.

    The hashes are found first, so no other page is sent to the calling process.
    """
    hashed = pages.select(F.xxhash64(html).alias("hash"), html).where(F.col(html).isNotNull())
    chosen = [row[0] for row in hashed.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    drawn = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min(html).alias("page")).collect()
    texts = [block.text for row in sorted(drawn) for block in blocks(row["page"])]
    return train(texts or ["text"])


def with_main_text(pages: DataFrame, weights: dict[str, np.ndarray], html: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Adds ``text`` (the article's blocks, joined by one space) and ``blocks`` (the
    same, apart); columns of these names are replaced.  Null and empty pages, and
    pages without an article, have an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(weights)

    def work(values: list[str | None]) -> Iterable:
        parsed = [blocks(value) for value in values]
        kept = [[b.text for b, main in zip(page, row) if main] for page, row in zip(parsed, label(parsed, sent.value))]
        return [" ".join(texts) for texts in kept], kept

    added = StructType([StructField("text", StringType()), StructField("blocks", ArrayType(StringType()))])
    return add_columns(pages, html, added, lambda: work)
