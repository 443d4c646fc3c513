"""The technology dictionary and alias matching against post texts.

An alias matches a post when the lower-cased text contains it literally with
a boundary on each side.  Two boundary rules exist:

* ``"word"``: a word boundary just before the alias's first character and just
  after its last, so 'c++' needs a word character after it and 'c' matches
  'c++ and';
* ``"symbol"``: no word character before, and neither a word character nor
  '+' nor '#' after, so 'c++' and 'c#' match ordinary text.

Matching is relational, so the dictionary may be as large as the posts.  Each
text is split once into its distinct word runs; these, without the text, are
joined with the first word run of each alias.  Aliases that are one whole word
match at once.  The others come back to their post as patterns and are tested
there, where the text already is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiring_signals.functions.text import WORD_CHAR, strip_ws

WORD = WORD_CHAR
WORD_RUN = WORD + "+"

BOUNDARIES = ("word", "symbol")


def load_dictionary(aliases: DataFrame) -> DataFrame:
    """One row per lower-cased alias that names exactly one canonical technology.

    Rows without a standard name are ignored; repeats and case variants of an
    alias collapse; an alias with two or more names is rejected (see
    :func:`rejected_aliases`).  Columns: alias, standard_name.
    """
    spans = _named(aliases).groupBy("alias").agg(F.min("standard_name").alias("lo"), F.max("standard_name").alias("hi"))
    return spans.where(F.col("lo") == F.col("hi")).select("alias", F.col("lo").alias("standard_name"))


def rejected_aliases(aliases: DataFrame) -> DataFrame:
    """Aliases that map to several canonical names, with the sorted conflicting names."""
    names = _named(aliases).groupBy("alias").agg(F.array_sort(F.collect_set("standard_name")).alias("conflicting_names"))
    return names.where(F.size("conflicting_names") > 1)


def _named(aliases: DataFrame) -> DataFrame:
    return aliases.where(F.col("standard_name").isNotNull()).select(F.lower("name_stack").alias("alias"), "standard_name")


def _quote(alias: Column) -> Column:
    """The alias as a literal regex fragment (\\Q...\\E, with any \\E inside escaped)."""
    return F.concat(F.lit(r"\Q"), F.replace(alias, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def match_pattern(alias: Column, boundary: str) -> Column:
    """A pattern that finds an alias in lower-cased text, with the given boundary on each side."""
    first_is_word = F.substring(alias, 1, 1).rlike("^" + WORD)
    last_is_word = F.substring(alias, -1, 1).rlike("^" + WORD)
    if boundary == "word":
        before = F.when(first_is_word, F.lit(f"(?<!{WORD})")).otherwise(F.lit(f"(?<={WORD})"))
        after = F.when(last_is_word, F.lit(f"(?!{WORD})")).otherwise(F.lit(f"(?={WORD})"))
    elif boundary == "symbol":
        before = F.lit(f"(?<!{WORD})")
        after = F.lit(r"(?![\p{L}\p{N}_+#])")
    else:
        raise ValueError(f"boundary must be one of {BOUNDARIES}, got {boundary!r}")
    return F.concat(before, _quote(alias), after)


# Marks the key of an alias that needs no pattern: its word must stand free.
# With word boundaries every word run does, and its key needs no mark.
FREE = {"word": "", "symbol": " "}

# A word run, or any other character but a space (see _tokens).
PIECE = rf"{WORD}++|[^\p{{L}}\p{{N}}_ ]"


def _keyed_dictionary(dictionary: DataFrame, boundary: str) -> DataFrame:
    """Aliases keyed by their first word run, or by their first character if they have none."""
    alias = F.col("alias")
    first_run = F.nullif(F.regexp_extract(alias, WORD_RUN, 0), F.lit(""))
    one_word = alias.rlike(f"^{WORD_RUN}\\z")
    return dictionary.where(F.length(alias) > 0).select(
        F.when(one_word, F.concat(alias, F.lit(FREE[boundary])))
        .otherwise(F.coalesce(first_run, F.substring(alias, 1, 1)))
        .alias("token"),
        F.when(~one_word, match_pattern(alias, boundary)).alias("pattern"),
        "alias",
        "standard_name",
    )


def _tokens(lowered: Column, boundary: str) -> Column:
    """Distinct keys of a text: its word runs, its free words and its other characters.

    The space is always among them: patterns decide whether an alias that begins with one is there.
    """
    keys = [F.array(F.lit(" ")), F.regexp_extract_all(lowered, F.lit(PIECE), F.lit(0))]
    if FREE[boundary]:
        free = F.regexp_extract_all(lowered, F.lit(WORD_RUN + r"(?![\p{L}\p{N}_+#])"), F.lit(0))
        keys.append(F.transform(free, lambda word: F.concat(word, F.lit(FREE[boundary]))))
    return F.array_distinct(F.concat(*keys))


def candidates(
    posts: DataFrame, dictionary: DataFrame, key: str = "id", text: str = "text", boundary: str = "word"
) -> DataFrame:
    """What each text may mention, one row per key with any: ``names``, found for certain,
    and ``checks``, names that hold if their pattern matches the lower-cased text.
    """
    words = posts.where(F.col(text).isNotNull()).select(key, F.explode(_tokens(F.lower(text), boundary)).alias("token"))
    check = F.when(F.col("pattern").isNotNull(), F.struct("alias", "pattern", "standard_name"))
    name = F.when(F.col("pattern").isNull(), F.col("standard_name"))
    return (
        words.join(_keyed_dictionary(dictionary, boundary), "token")
        .groupBy(key)
        .agg(F.collect_set(name).alias("names"), F.collect_set(check).alias("checks"))
    )


def attach_stacks(posts: DataFrame, found: DataFrame, key: str, lowered: Column) -> DataFrame:
    """Adds ``tech_stack`` to posts from their :func:`candidates`; [] without a match.

    ``lowered`` is the lower-cased text that the patterns are tested on.
    """
    joined = posts.join(found, key, "left")
    # Most aliases that share a first word with a text are not in it, which a plain search tells sooner than a pattern.
    held = F.filter("checks", lambda check: F.contains(lowered, check["alias"]) & F.rlike(lowered, check["pattern"]))
    names = F.concat(F.col("names"), F.transform(held, lambda check: check["standard_name"]))
    stack = F.coalesce(F.array_sort(F.array_distinct(names)), F.array().cast("array<string>"))
    return joined.withColumn("tech_stack", stack).drop("names", "checks")


def with_tech_stack(
    posts: DataFrame,
    dictionary: DataFrame,
    key: str,
    text: str = "text",
    boundary: str = "word",
    repeated_keys: bool = False,
) -> DataFrame:
    """Adds ``tech_stack`` (sorted, distinct, [] when nothing matches) to every post row.

    ``key`` must identify the text (a post id, or a fingerprint of the text).  When
    ``posts`` is already partitioned by ``key``, the join back reuses that
    partitioning.  With ``repeated_keys`` each text is split once however often it
    repeats (the duplicate removal combines map-side, so a hot text costs little).
    """
    distinct_texts = posts.select(key, text)
    if repeated_keys:
        distinct_texts = distinct_texts.dropDuplicates([key])
    return attach_stacks(posts, candidates(distinct_texts, dictionary, key, text, boundary), key, F.lower(text))


def match_pairs(
    posts: DataFrame, dictionary: DataFrame, key: str = "id", text: str = "text", boundary: str = "word"
) -> DataFrame:
    """(key, standard_name) pairs such that an alias of the name matches the post's text.

    ``key`` is unique, so pairs are too.  Posts without a match give no row.  ``dictionary`` has columns alias,
    standard_name (see :func:`load_dictionary`).
    """
    stacked = with_tech_stack(posts.select(key, text), dictionary, key, text, boundary)
    return stacked.select(key, F.explode("tech_stack").alias("standard_name"))


def _same_spelling(name: Column) -> Column:
    """A name without everything but letters, digits, '+' and '#'; null if nothing remains."""
    return F.nullif(F.regexp_replace(name, r"[^\p{L}\p{N}+#]", ""), F.lit(""))


def dictionary_gaps(listed: DataFrame, posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Technologies that the dictionary lacks but that posts name, as found by a chat model.

    ``listed`` has the ``tech_stack`` of each good reply, ``posts`` the columns id and text.
    ``replies`` counts the replies that list a name, ``posts`` the texts in which it stands free.
    ``known_as`` is the technology whose aliases differ from the name in spaces and punctuation
    only, null where there is none or where several are meant.
    """
    names = F.array_distinct(F.transform("tech_stack", lambda name: F.lower(strip_ws(name))))
    counts = listed.select(F.explode(names).alias("name")).where("name != ''").groupBy("name").agg(F.count("*").alias("replies"))
    lacking = counts.join(dictionary.select(F.col("alias").alias("name")), "name", "left_anti")

    as_aliases = lacking.select(F.col("name").alias("alias"), F.col("name").alias("standard_name"))
    found = match_pairs(posts, as_aliases, boundary="symbol").groupBy(F.col("standard_name").alias("name")).agg(F.count("*").alias("posts"))
    spelled = dictionary.groupBy(_same_spelling(F.col("alias")).alias("spelling")).agg(
        F.min("standard_name").alias("known_as"), F.max("standard_name").alias("other")
    )
    return (
        lacking.join(found, "name")
        .withColumn("spelling", _same_spelling(F.col("name")))
        .join(spelled.where("known_as = other"), "spelling", "left")
        .select("name", "posts", "replies", "known_as")
    )
