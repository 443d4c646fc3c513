"""Extractors that read job attributes from a post's text, as native Spark expressions.

All of them run inside whole-stage code generation (the role filter uses
JVM-side higher-order functions), so silver needs no Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiring_signals.functions.text import NON_WORD_CHAR, WORD_CHAR, first_line, strip_ws, words

EM_DASH = "—"

# Words that mark a header field as a job title.
ROLE_KEYWORDS = (
    "engineer",
    "engineers",
    "swe",
    "manager",
    "lead",
    "developer",
    "developers",
    "architect",
    "devrel",
    "senior",
    "staff",
    "product",
)

# Work-mode labels with the substrings that select them, tested in this order.
WORK_MODES = (
    ("Onsite", ("on-site", "onsite", "in-office", "in office", "in-person")),
    ("Hybrid", ("hybrid",)),
    ("Remote", ("remote", "anywhere", "wfh")),
)
NO_WORK_MODE = "Not Mentioned"

# Seniority labels with the substrings that select them, tested in this order;
# a post with roles but none of these is "Mid".
SENIORITY_LEVELS = (
    ("Principal", ("principal",)),
    ("Staff", ("staff",)),
    ("Lead", ("lead",)),
    ("Manager", ("manager",)),
    ("Senior", ("senior", "sr")),
    ("Junior", ("junior", "jr")),
    ("Intern", ("intern",)),
)
DEFAULT_SENIORITY = "Mid"


def _any_contains(col: Column, needles: Sequence[str]) -> Column:
    cond = F.lit(False)
    for needle in needles:
        cond = cond | col.contains(needle)
    return cond


def _before_paren(col: Column) -> Column:
    """Cut at the first '(' and strip; text without '(' is returned unchanged."""
    return F.when(col.contains("("), strip_ws(F.substring_index(col, "(", 1))).otherwise(col)


def company(text: Column) -> Column:
    """Company name by separator precedence over the whole text.

    '|' first, then an em dash anywhere, then ' - '; a text starting with
    'at ' gives the rest of the text in lower case; otherwise '[UNKNOWN]' and
    the first two words of line one, or 'Unknown'.
    """
    lower = F.lower(text)
    pipe_part = _before_paren(strip_ws(F.substring_index(text, "|", 1)))
    before_dash = F.when(text.contains(EM_DASH), F.substring_index(text, EM_DASH, 1)).otherwise(
        F.substring_index(text, " - ", 1)
    )
    dash_part = _before_paren(strip_ws(before_dash))
    head_words = F.slice(words(first_line(text)), 1, 2)
    return (
        F.when(text.isNull(), F.lit("Unknown"))
        .when(text.contains("|"), pipe_part)
        .when(text.contains(EM_DASH) | text.contains(" - "), dash_part)
        .when(lower.startswith("at "), strip_ws(F.substring(lower, 4, 1 << 30)))
        .when(F.size(head_words) > 0, F.concat(F.lit("[UNKNOWN]"), F.array_join(head_words, " ")))
        .otherwise(F.lit("Unknown"))
    )


def work_mode(text: Column, modes=WORK_MODES, default: str = NO_WORK_MODE) -> Column:
    """Onsite, Hybrid, Remote or Not Mentioned, by plain substring tests on the lower-cased text."""
    content = F.lower(text)
    expr = None
    for label, needles in modes:
        cond = _any_contains(content, needles)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def _keyword_pattern(keywords: Sequence[str]) -> str:
    alternation = "|".join(sorted(keywords, key=len, reverse=True))
    return f"(?<!{WORD_CHAR})(?:{alternation})(?!{WORD_CHAR})"


def roles(text: Column, keywords: Sequence[str] = ROLE_KEYWORDS) -> Column:
    """Job titles from the pipe-separated header (line one), first field dropped.

    A field is kept when it is not a link and contains a keyword as a whole
    word; it is then cut before its first ' - ' and stripped.  Empty results
    are dropped; case, order and repeats are kept.
    """
    header = first_line(text)
    fields = F.slice(F.split(header, r"\|"), 2, 1 << 30)
    pattern = _keyword_pattern(keywords)
    kept = F.filter(
        fields,
        lambda f: (~strip_ws(f).startswith("http")) & F.lower(f).rlike(pattern),
    )
    cut = F.transform(kept, lambda f: strip_ws(F.substring_index(f, " - ", 1)))
    titles = F.filter(cut, lambda f: f != "")
    return F.when(text.isNull() | ~header.contains("|"), F.array().cast("array<string>")).otherwise(titles)


def seniority(role_list: Column, levels=SENIORITY_LEVELS, default: str = DEFAULT_SENIORITY) -> Column:
    """One level per post from its roles, judged together by substring precedence; null without roles."""
    joined = F.lower(F.array_join(role_list, " "))
    expr = F.when(F.coalesce(F.size(role_list), F.lit(0)) <= 0, F.lit(None).cast("string"))
    for label, needles in levels:
        expr = expr.when(_any_contains(joined, needles), F.lit(label))
    return expr.otherwise(F.lit(default))


__all__ = [
    "ROLE_KEYWORDS",
    "WORK_MODES",
    "SENIORITY_LEVELS",
    "NON_WORD_CHAR",
    "company",
    "work_mode",
    "roles",
    "seniority",
]
