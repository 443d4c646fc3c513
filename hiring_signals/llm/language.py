"""Language identification by rank-order profiles of character n-grams.

A language's profile ranks its most frequent n-grams.  A text is given the
language whose profile orders the text's own most frequent n-grams most alike:
the out-of-place distance adds up how far each n-gram has moved.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hiring_signals.llm.columns import add_columns, slices

UNKNOWN = "und"
PROFILE = 400  # n-grams ranked for each language and text
LEAST_SCORE = 0.35  # clean texts kept aside from learning score 0.44 or more, random letters 0.3 at most
CODE_BITS = 20  # n-grams are counted under hashes of so many bits
SLICE_BYTES = 1 << 16  # of text at a time; its n-grams take some 150 times as much memory
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

PREDICTED = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 1-, 2- and 3-grams of lower-case letters, with their text's index.

    Runs of other characters count as one boundary mark, which n-grams may begin
    or end with.
    """
    marked = [f" {text.lower()} " if text else "  " for text in texts]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int64), [len(text) for text in marked])
    letter = letters()[points]
    held = letter.copy()
    held[1:] |= letter[:-1]
    held[:-1] |= letter[1:] & ~letter[:-1]
    symbols = np.where(letter, points, 0)[held].astype(np.uint64)
    text_of, letter = text_of[held], letter[held]
    if not len(symbols):
        return np.empty(0, np.int64), np.empty(0, np.int64)

    first, second, third = (symbols * factor for factor in MIX)
    two = first[:-1] + second[1:] + np.uint64(1 << 40)
    three = first[:-2] + second[1:-1] + third[2:]
    is_two = (letter[:-1] | letter[1:]) & (text_of[:-1] == text_of[1:])
    is_three = letter[1:-1]
    codes = np.concatenate([first[letter], two[is_two], three[is_three]])
    codes ^= codes >> np.uint64(29)
    codes *= MIX[1]
    owners = np.concatenate([text_of[letter], text_of[1:][is_two], text_of[1:-1][is_three]])
    return owners, (codes >> np.uint64(64 - CODE_BITS)).astype(np.int64)


def top_grams(texts: list[str | None], most: int = PROFILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, n-gram and rank (from 0) of each text's ``most`` frequent n-grams."""
    owners, codes = grams(texts)
    keys = np.sort((owners << CODE_BITS) | codes)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    owners, codes = keys >> CODE_BITS, keys & ((1 << CODE_BITS) - 1)
    order = np.lexsort((codes, -counts, owners)) if len(texts) > 1 << 15 else _by_count(owners, codes, counts)
    owners, codes = owners[order], codes[order]
    ranks = np.arange(len(owners)) - np.searchsorted(owners, owners)
    kept = ranks < most
    return owners[kept], codes[kept], ranks[kept]


def _by_count(owners: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Order by text, falling count and n-gram, through one packed sort key."""
    falling = (1 << 28) - 1 - np.minimum(counts, (1 << 28) - 1)
    return np.argsort((owners << 48) | (falling << CODE_BITS) | codes)


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = PROFILE
) -> dict[str, list[int]]:
    """Rank the n-grams of each language over all labelled texts.

    Rows with a null language or text teach nothing.  Counts are summed inside
    each task before the shuffle, so a language with most of the rows costs no
    more there than another.  What comes back is ``most`` numbers a language.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                names = part.column("lang").to_pylist()
                owners, codes = grams(part.column("text").to_pylist())
                known = sorted(set(names))
                index = np.array([known.index(name) for name in names], np.int64)[owners]
                for i, name in enumerate(known):
                    total = totals.setdefault(name, np.zeros(1 << CODE_BITS, np.int64))
                    np.add.at(total, codes[index == i], 1)
                if len(totals) > 16:
                    yield from _counted(totals)
        yield from _counted(totals)

    counted = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = counted.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= most)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _counted(totals: dict[str, np.ndarray]):
    while totals:
        name, total = totals.popitem()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(total[found])],
            names=["lang", "gram", "n"],
        )


def predict(texts: list[str | None], profiles: dict[str, list[int]], most: int = PROFILE) -> tuple[list, list]:
    """Nearest language and score of each text; equal distances go to the first name."""
    names = sorted(profiles)
    owners, codes, ranks = top_grams(texts, most)
    n = np.bincount(owners, minlength=len(texts))
    best, language = np.full(len(texts), np.inf), np.full(len(texts), -1)
    places = np.full(1 << CODE_BITS, -1, np.int32)
    for i, name in enumerate(names):
        places[profiles[name]] = np.arange(len(profiles[name]))
        there = places[codes]
        places[profiles[name]] = -1
        moved = np.where(there < 0, most, np.abs(there - ranks))
        distance = np.bincount(owners, moved, len(texts))
        nearer = (distance < best) & (n > 0)
        best[nearer], language[nearer] = distance[nearer], i
    known = language >= 0
    score = np.zeros(len(texts))
    score[known] = 1 - best[known] / (most * n[known])
    return [names[i] if i >= 0 else UNKNOWN for i in language], score.tolist()


def with_language(rows: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """Predict the language of every whole text from its n-grams alone.

    Adds ``lang_pred`` and ``score`` (1: the n-grams stand in the profile's order,
    0: none occurs there); columns of these names are replaced.  A null text, or
    one without a letter, is ``und`` with score 0, as is every text when there is
    no profile.
    """
    sent = rows.sparkSession.sparkContext.broadcast(profiles)
    return add_columns(rows, text, PREDICTED, lambda: lambda texts: predict(texts, sent.value), SLICE_BYTES)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept aside from learning, to measure accuracy on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
