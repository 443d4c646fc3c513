"""Removal of lines that repeat across a corpus.

Every line, and every sentence of a longer line, is a unit and is reduced to a digest
of its normalised form.  Units of few words are taken together with those around them.
The first occurrence of such a passage in the order of the documents stays, all others
are cut out.  Sentences let a copied passage be found inside a paragraph whose other
parts are new.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from xxhash import xxh3_128_digest

from hiring_signals.llm.columns import add_columns, without
from hiring_signals.sources.storage import fresh_dir

MIN_WORDS = 5
UNIT_END = re.compile(r"(?<=\n)|(?<=[.!?] )")  # a unit keeps the white space behind it
WORDS = re.compile(r"[^\W_]+")
DIGEST = 16  # bytes

UNITS = StructType([StructField("digests", BinaryType()), StructField("sizes", BinaryType())])


def unit_digests(text: str | None) -> tuple[bytes, bytes]:
    """Digests and numbers of words (255 at most) of all units of a text.

    Units are compared by their words in lower case.  A unit without words has size 0.
    """
    units = [WORDS.findall(unit) for unit in UNIT_END.split(text.lower())] if text else []
    digests = b"".join([xxh3_128_digest(" ".join(words).encode("utf-8", "replace")) for words in units])
    return digests, bytes([min(255, len(words)) for words in units])


def passages(digests: bytes, sizes: bytes, repeated: list[int], min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """First unit, last unit and digest of all passages of ``min_words`` words that may repeat.

    A unit with enough words is a passage.  Around a shorter one, the shortest runs of units that
    begin or end with it are; together they cover every longer run.  All units of a repeated
    passage are ``repeated``, so others end a run.  Units without words take no part.
    """
    filled = [i for i, size in enumerate(sizes) if size]
    held, places = set(repeated), {unit: place for place, unit in enumerate(filled)}
    found = set()
    for unit in repeated:
        for step in (1, -1):
            place, words = places[unit], 0
            while 0 <= place < len(filled) and filled[place] in held and words < min_words:
                words += sizes[filled[place]]
                place += step
            if words >= min_words:
                found.add(tuple(sorted((places[unit], place - step))))
    for first, last in sorted(found):
        parts = [digests[DIGEST * i : DIGEST * (i + 1)] for i in filled[first : last + 1]]
        yield filled[first], filled[last], parts[0] if len(parts) == 1 else xxh3_128_digest(b"".join(parts))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each unit with words; ``mark`` is the first half of its digest."""
    for batch in batches:
        for row, digests, sizes in zip(*(batch.column(x).to_pylist() for x in ("_row", "digests", "sizes"))):
            unit = np.flatnonzero(np.frombuffer(sizes, np.uint8))
            mark = np.frombuffer(digests, np.int64)[::2][unit]
            columns = [np.full(len(unit), row), unit.astype(np.int32), mark]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["_row", "unit", "mark"])


def drop_repeated_lines(
    rows: DataFrame, order: str, text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Keep the first occurrence of each line or sentence, by ``order``, then place in the text.

    Repeated passages of fewer than ``min_words`` words stay, as they coincide by chance;
    a longer one is cut even if it consists of short lines or sentences.  Inside one text, an
    occurrence that overlaps the first one stays.
    The text keeps its other units; ``removed`` lists the start and end (code points
    of the old text, end exclusive) of the cut ones, so they can be put back.  A
    column ``removed`` is replaced.  Rows with a null ``order`` rank last; among equal
    ones the stored row order decides, and repeated rows are documents of their own.
    Null texts stay null, and a text whose units are all cut becomes empty.

    The rows are first written with a number and the digests of their units, so texts are
    normalised once.  Only digests are grouped.  Passages are formed where units repeat, as a
    passage repeats only if each of its units does.  A line that fills a third of the corpus is
    counted inside the tasks; the counts are stored, so that Spark can split its join.
    """
    spark = rows.sparkSession
    root = fresh_dir(spark, "repeated-lines")
    kept = without(rows, ["removed", "_row", "_text", *UNITS.names])
    numbered = rows.select(*kept, F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"))
    start = lambda: lambda texts: zip(*map(unit_digests, texts))
    add_columns(numbered, "_text", UNITS, start).drop("_text").write.parquet(f"{root}/rows")
    numbered = spark.read.parquet(f"{root}/rows")

    units = numbered.select("_row", "digests", "sizes").mapInArrow(_listed, "_row long, unit int, mark long")
    units.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark").write.parquet(f"{root}/common")
    repeated = units.join(spark.read.parquet(f"{root}/common"), "mark").groupBy("_row").agg(F.array_sort(F.collect_list("unit")).alias("repeated"))

    @F.arrow_udf("array<struct<from: int, to: int, digest: binary>>")
    def formed(digests: pa.Array, sizes: pa.Array, repeated: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("digest", pa.binary())]))
        values = zip(digests.to_pylist(), sizes.to_pylist(), repeated.to_pylist())
        return pa.array([[dict(zip(("from", "to", "digest"), x)) for x in passages(*value, min_words)] for value in values], kind)

    rank = F.struct(F.col(order).isNull().alias("absent"), F.col(order).alias("order"), "_row")
    narrow = numbered.select("_row", rank.alias("rank"), "digests", "sizes")
    found = narrow.join(repeated, "_row").select("rank", F.explode(formed("digests", "sizes", "repeated")).alias("passage"))
    found.select("passage.digest", F.struct("rank", "passage.from", "passage.to").alias("place")).write.parquet(f"{root}/passages")
    found = spark.read.parquet(f"{root}/passages")
    first = found.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first.write.parquet(f"{root}/first")
    first = spark.read.parquet(f"{root}/first")
    overlaps = (F.col("place.rank._row") == F.col("first.rank._row")) & (F.col("place.from") <= F.col("first.to"))
    cut = (
        found.join(first, "digest")
        .where(~overlaps)
        .groupBy(F.col("place.rank._row").alias("_row"))
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("place.from", "place.to")))).alias("_cut"))
    )

    @F.arrow_udf("struct<text: string, removed: array<struct<start: int, end: int>>>")
    def without_units(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        left, removed = [], []
        for value, cut in zip(texts, numbers):
            if not cut.is_valid:
                left.append(None)
                removed.append([])
                continue
            gone, at, stay, spans = set(cut.as_py()), 0, [], []
            for number, unit in enumerate(UNIT_END.split(value.as_py())):
                if number in gone:
                    spans.append({"start": at, "end": at + len(unit)})
                else:
                    stay.append(unit)
                at += len(unit)
            left.append("".join(stay))
            removed.append(spans)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, kind)], ["text", "removed"])

    touched = F.when(F.col("_cut").isNotNull(), F.col(text))
    done = numbered.select(*kept, "_row").join(cut, "_row", "left").select(*kept, "_cut", without_units(touched, "_cut").alias("removed"))
    new = F.when(F.col("_cut").isNotNull(), F.col("removed.text")).otherwise(F.col(text)).alias(text)
    return done.select(*[new if name == text else name for name in kept], F.col("removed.removed").alias("removed"))
