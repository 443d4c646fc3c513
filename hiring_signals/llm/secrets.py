"""Finding secrets in texts with Spark SQL functions alone.

Three patterns find credentials of known shape.  Others are found by their
randomness: a window slides over each long run of key-like characters, its
character counts are updated by the one that enters and the one that leaves, and
a Shannon entropy above the limit of the run's character class gives a span.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, group that holds the value, least characters of this group.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
]

WINDOW = 20
CANDIDATE = rf"([A-Za-z0-9+/_=-]{{{WINDOW},}})"

# Kind of span, alphabet of the class, bits of entropy in a window from which it counts.
CLASSES = [
    ("random_hex", "0123456789abcdef", 3.0),
    ("random_text", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.8),
]

# Runs that look random but are no secrets.
ALLOWED = [
    r"^[A-Za-z]+$",  # words written together
    r"^[0-9+=_-]+$",  # numbers and rules
    r"^(?:[A-Za-z]+[/_=-]+)+[A-Za-z]*[0-9]{0,4}$",  # paths and names of words
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # record identifiers
    r"(?i)example|placeholder|changeme",
]

SPAN = "array<struct<start: int, order: int, kind: string, end: int>>"


def found(text: Column, pattern: str) -> Column:
    """All matches from left to right: start, end (code points, end exclusive) and value.

    The pieces between the matches tell where each one starts.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    pieces = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["value"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["matches"], F.array(match)).alias("matches"))

    pairs = F.zip_with(
        F.slice(pieces, F.lit(1), F.size(values)),
        values,
        lambda piece, value: F.struct(piece.alias("piece"), value.alias("value")),
    )
    start = F.struct(F.lit(0).alias("at"), none.alias("matches"))
    placed = F.aggregate(pairs, start, place, lambda state: state["matches"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _span(order: int, kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"))


def known_secrets(text: Column) -> Column:
    """Spans of the known patterns, in order of start, then of the patterns."""
    spans = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        long_enough = lambda match: F.length(F.regexp_extract(match["value"], pattern, group)) >= least
        spans.append(
            F.transform(
                F.filter(found(text, pattern), long_enough),
                lambda match: _span(order, kind, match["start"], match["end"]),
            )
        )
    return F.array_sort(F.concat(*spans))


def _put(counts: Column, at: Column, value: Column) -> Column:
    """An array with the element ``at`` (from 1) replaced."""
    after = F.greatest(F.size(counts) - at, F.lit(0))
    return F.concat(F.slice(counts, F.lit(1), at - 1), F.array(value), F.slice(counts, at + 1, after))


def random_stretch(run: Column, alphabet: str, limit: float, window: int = WINDOW) -> Column:
    """First and last character (from 1, 0: none) of the windows whose entropy reaches ``limit``.

    A window with counts c has log2(window) - sum(c log2 c) / window bits.  Only the
    terms of the entering and the leaving character change from one window to the next.
    """
    terms = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(window + 2)])
    codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(alphabet), c))
    codes = F.filter(codes, lambda code: code > 0)

    def step(state: Column, i: Column) -> Column:
        entering = F.element_at(state["codes"], i)
        leaving = F.when(i > window, F.element_at(state["codes"], F.greatest(i - window, F.lit(1))))
        count = F.element_at(state["counts"], entering)
        total = state["total"] + F.element_at(terms, count + 2) - F.element_at(terms, count + 1)
        counts = _put(state["counts"], entering, count + 1)
        return F.struct(counts.alias("counts"), total.alias("total"), leaving.alias("leaving"))

    def slide(state: Column, i: Column) -> Column:
        added = step(state, i)
        return F.aggregate(
            F.array(added),
            state,
            lambda before, now: _left(before, now, i),
        )

    def _left(before: Column, now: Column, i: Column) -> Column:
        count = F.element_at(now["counts"], F.coalesce(now["leaving"], F.lit(1)))
        gone = now["leaving"].isNotNull()
        total = now["total"] + F.when(
            gone, F.element_at(terms, F.greatest(count, F.lit(1))) - F.element_at(terms, count + 1)
        ).otherwise(0.0)
        counts = F.when(gone, _put(now["counts"], now["leaving"], count - 1)).otherwise(now["counts"])
        random = (i >= window) & (log2(window) - total / window >= limit)
        return F.struct(
            before["codes"].alias("codes"),
            counts.alias("counts"),
            total.alias("total"),
            F.when(random & (before["first"] == 0), i - window + 1).otherwise(before["first"]).alias("first"),
            F.when(random, i).otherwise(before["last"]).alias("last"),
        )

    start = F.struct(
        codes.alias("codes"),
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("first"),
        F.lit(0).alias("last"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.length(run)),
        start,
        slide,
        lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")),
    )


def random_secrets(text: Column, allowed: list[str] = ALLOWED) -> Column:
    """Spans of random characters in runs that no pattern of ``allowed`` matches."""
    suspect = F.filter(
        found(text, CANDIDATE), lambda run: ~F.exists(F.array(*map(F.lit, allowed)), lambda p: F.rlike(run["value"], p))
    )

    def spans(run: Column) -> Column:
        kinds = []
        for order, (kind, alphabet, limit) in enumerate(CLASSES, len(PATTERNS)):
            stretch = random_stretch(run["value"], alphabet, limit)
            kinds.append(
                F.transform(
                    F.array(stretch),
                    lambda s: _span(order, kind, run["start"] + s["first"] - 1, run["start"] + s["last"]),
                )
            )
        return F.when(run["value"].rlike("^[0-9a-f]+$"), kinds[0]).otherwise(kinds[1])

    return F.filter(F.flatten(F.transform(suspect, spans)), lambda span: span["end"] > span["start"])


def with_secrets(rows: DataFrame, text: str = "text", allowed: list[str] = ALLOWED) -> DataFrame:
    """Find the secrets of every whole text.

    Adds ``known`` (spans of the patterns) and ``spans`` (these and the random
    stretches), arrays of start, order, kind and end in code points with the end
    exclusive, sorted by start, then kind; columns of these names are replaced.
    The allow-list suppresses random stretches only.  A null text counts as empty
    and has no spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    both = F.array_sort(F.concat("known", random_secrets(whole, allowed)))
    return rows.withColumn("known", known_secrets(whole)).withColumn("spans", both)


def joined(spans: str) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
