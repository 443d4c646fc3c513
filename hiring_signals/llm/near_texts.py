"""Near-duplicate texts by DartMinHash signatures over word shingles.

A text is a set of elements (shingles of five words) with weights.  Darts are
thrown at random into the plane of elements and weights, at places that depend on
hashes alone, so all texts see the same darts.  A text keeps the darts that land
below its elements' weights; of these, the earliest for each coordinate form its
signature.  Two signatures agree in a coordinate with the probability of the
texts' weighted Jaccard similarity.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from hiring_signals.llm.columns import add_columns, without
from hiring_signals.llm.components import connected_components
from hiring_signals.llm.decontaminate import words_of
from hiring_signals.sources.storage import fresh_dir

SHINGLE = 5
SIMILARITY = 0.8
# At the least similarity, 32 bands of 6 coordinates miss 6 pairs in 100,000.
BANDS, BAND_ROWS = 32, 6
SLICE_BYTES = 1 << 19
TEXT_BYTES = 1000  # counted for each text besides its own, as short ones need as many darts

BASE = np.uint64(0x5851F42D4C957F2D)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Chance of at least 1, 2, ... darts in a region of one dart on average (Poisson).
DARTS = [0.6321205588, 0.2642411177, 0.0803013971, 0.0189881569, 0.0036598468, 0.0005941848, 8.32411e-5, 1.02492e-5]

PARTNERS = 4  # of each bucket in later rounds, when most links are known
WORTHWHILE = 0.1  # share of links among compared pairs for which another round with partners is made

SHINGLES = StructType([StructField("shingles", BinaryType())])
SIGNED = StructType([StructField("digest", BinaryType()), StructField("bands", ArrayType(LongType()))])


def mix(values: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    size = 1 << bits
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x)]), dtype=np.uint64) for x in (BASE, UNBASE))


def shingles(texts: list[bytes], width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Index of the text and hash of each run of ``width`` words.

    ``texts`` hold words separated by one space.  A text of fewer words is one
    shingle, an empty text has none.  The hashes are differences of one running
    polynomial over all bytes.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    lengths = np.array([len(text) for text in texts], np.int64)
    ends = np.flatnonzero(joined == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    filled = ends > starts  # an empty text leaves an empty word
    starts, ends = starts[filled], ends[filled]
    owners = np.searchsorted(np.cumsum(lengths + 1), starts, side="right")

    up, down = powers(max(20, int(len(joined)).bit_length()))
    running = np.concatenate([[np.uint64(0)], np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[: len(joined)])])
    n = np.bincount(owners, minlength=len(texts))
    last_of = np.cumsum(n)[owners] - 1 if len(owners) else owners
    last = np.minimum(np.arange(len(owners)) + width - 1, last_of)
    begins = np.arange(len(owners)) == last_of - n[owners] + 1
    whole = (last - np.arange(len(owners)) == width - 1) | (begins & (n[owners] < width))
    first, last = np.flatnonzero(whole), last[whole]
    return owners[first], mix((running[ends[last]] - running[starts[first]]) * down[starts[first]])


def signatures(owners: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """DartMinHash signatures, one row of ``size`` numbers for each text.

    The plane above each element is tiled: weights from 0 to 1, 1 to 2, 2 to 4, ...,
    and each layer in time by regions of area 1.  Only regions in which a text can
    still find an early dart are opened; texts with an empty coordinate look on
    twice as long.  A text without elements has a row of the largest number.
    """
    earliest = np.full(texts * size, np.iinfo(np.uint64).max, np.uint64)
    total = np.bincount(owners, weights, texts)
    until = size * (log(size) + 2) / np.maximum(total, 1e-9)
    since, open_texts = np.zeros(texts), total > 0
    while open_texts.any():
        active = open_texts[owners]
        text, element, weight = owners[active], elements[active], weights[active]
        layer = 0
        while len(text):
            bottom, height = (0.0, 1.0) if layer == 0 else (2.0 ** (layer - 1), 2.0 ** (layer - 1))
            reached = weight > bottom
            text, element, weight = text[reached], element[reached], weight[reached]
            begin = np.floor(since[text] * height).astype(np.int64)
            regions = np.ceil(until[text] * height).astype(np.int64) - begin
            owner = np.repeat(np.arange(len(text)), regions)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(regions) - regions, regions) + begin[owner]
            seed = mix(element[owner] + mix(step.astype(np.uint64) * np.uint64(64) + np.uint64(layer)))
            chance = (seed >> np.uint64(11)) * 2.0**-53
            for number, least in enumerate(DARTS):
                hit = chance < least
                owner, step, seed, chance = owner[hit], step[hit], seed[hit], chance[hit]
                dart = mix(seed + np.uint64(number + 1))
                place = mix(dart)
                time = (step + (place >> np.uint64(32)) * 2.0**-32) / height
                above = bottom + (place & np.uint64(0xFFFFFFFF)) * 2.0**-32 * height
                lands = (above < weight[owner]) & (time < until[text[owner]])
                coordinate = (dart[lands] >> np.uint64(32)) % np.uint64(size)
                packed = (time[lands].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (
                    dart[lands] & np.uint64(0xFFFFFFFF)
                )
                np.minimum.at(earliest, text[owner[lands]] * size + coordinate.astype(np.int64), packed)
            layer += 1
        empty = (earliest.reshape(texts, size) == np.iinfo(np.uint64).max).any(axis=1)
        open_texts &= empty
        since, until = until, until * 2
    return earliest.reshape(texts, size)


def sign(texts: list[bytes | None], weighted: bool = False) -> tuple[list, list]:
    """Digest of the words and band hashes of each text; both null for texts without words."""
    plain = [b" ".join(words_of(text)) for text in texts]
    owners, elements = shingles(plain)
    weights = np.ones(len(owners))
    if weighted and len(owners):
        pairs, counts = np.unique(np.stack([owners.astype(np.uint64), elements]), axis=1, return_counts=True)
        owners, elements, weights = pairs[0].astype(np.int64), pairs[1], counts.astype(float)
    signed = signatures(owners, elements, weights, len(texts), BANDS * BAND_ROWS).reshape(len(texts), BANDS, BAND_ROWS)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    for i in range(BAND_ROWS):
        bands = mix(bands + signed[:, :, i])
    return [digest(text) for text in plain], [row if text else None for text, row in zip(plain, bands.view(np.int64))]


def digest(plain: bytes) -> bytes | None:
    return blake2b(plain, digest_size=16).digest() if plain else None


def shingle_sets(texts: list[bytes | None]) -> list[bytes]:
    """The distinct shingles of each text, as sorted 32-bit hashes."""
    owners, elements = shingles([b" ".join(words_of(text)) for text in texts])
    parts = np.split(elements.astype(np.uint32), np.searchsorted(owners, np.arange(1, len(texts))))
    return [np.unique(part).tobytes() for part in parts]


def similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two shingle sets."""
    first, second = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    shared = len(np.intersect1d(first, second, assume_unique=True))
    return shared / max(1, len(first) + len(second) - shared)


@F.arrow_udf(ArrayType(IntegerType()))
def unpacked(sets: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(x.as_py(), np.int32) for x in sets], pa.list_(pa.int32()))


def close_pairs(members: DataFrame, sets: DataFrame, least: float, path: str) -> DataFrame:
    """Pairs from different components, among them all with a similarity of ``least`` or more.

    Each text ranks its shingles from the most common one down.  Of the shingles that
    two texts share, the rarest has at least their number as its rank in both; so only
    rare shingles need to be joined, and what a template gives to all its texts is not.
    Shingles of one component are left out before that, and on each other shingle the
    members of the component that holds it most often meet only those of other ones.
    The rare shingles of all texts are stored at ``path``.
    """
    shingle = members.join(sets, "digest").select(
        "digest", "component", (F.octet_length("shingles") / 4).cast("int").alias("size"), F.explode(unpacked("shingles")).alias("shingle")
    )
    held = shingle.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    shared = held.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.count("*").alias("components"), F.max_by("component", F.struct("n", "component")).alias("main")
    )
    rank = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc("n"), "shingle"))
    ranked = shingle.join(shared.where("components > 1"), "shingle").withColumn("rank", rank)
    ranked = ranked.withColumn("apart", F.col("component") != F.col("main")).drop("n", "components", "main")
    part = least / (1 + least)  # of both sizes together that two similar texts share
    slack = 1e-6
    ranked = ranked.where(F.col("rank") >= least * F.col("size") - slack)  # of the longer one; the shorter needs fewer
    ranked.write.parquet(path)
    longer = members.sparkSession.read.schema(ranked.schema).parquet(path)
    shorter = longer.where(F.col("rank") >= 2 * part * F.col("size") - slack)

    def meet(longer: DataFrame, shorter: DataFrame) -> DataFrame:
        return (
            longer.alias("a")
            .join(shorter.alias("b"), "shingle")
            .where(F.struct("a.size", "a.digest") > F.struct("b.size", "b.digest"))
            .where(F.col("a.component") != F.col("b.component"))
            .where(F.least("a.rank", "b.rank") >= part * (F.col("a.size") + F.col("b.size")) - slack)
            .select(F.greatest("a.digest", "b.digest").alias("a"), F.least("a.digest", "b.digest").alias("b"))
        )

    return meet(longer.where("apart"), shorter).union(meet(longer.where("not apart"), shorter.where("apart"))).distinct()


def near_duplicates(
    rows: DataFrame, order: str, text: str = "text", least: float = SIMILARITY, weighted: bool = False
) -> DataFrame:
    """Group texts that are linked by a similarity of ``least`` or more.

    Adds ``class_id``, the smallest ``order`` value of the row's group, and
    ``kept``, true for one row of each group: the first by ``order``.  Columns of
    these names are replaced.  Texts whose words are equal belong together; a text
    without words (or null) is a group of its own, with its own ``order``.  Rows
    with a null ``order`` have no say in ``class_id`` and are kept only where no other is.

    The rows are first written with a number each, so that every later scan sees the
    same numbers.  Copies are reduced to one entry before anything is compared.  In each band's
    bucket the members are compared with one of them, by their whole shingle sets, and
    not with each other; rounds with a few other partners follow while they find many
    links.  The members of buckets that still hold several groups are then joined by
    their rare shingles, which leaves out no link between them.  No pair is compared twice.
    """
    spark = rows.sparkSession
    root = fresh_dir(spark, "near-texts")
    kept = without(rows, ["class_id", "kept", "_row", "_digest"])
    rows.select(*kept, F.monotonically_increasing_id().alias("_row")).write.parquet(f"{root}/rows")
    numbered = spark.read.parquet(f"{root}/rows")
    narrow = numbered.select("_row", F.col(order).alias("id"), F.col(text).cast("binary").alias("text"))
    start = lambda: lambda texts: sign(texts, weighted)
    signed = add_columns(narrow, "text", SIGNED, start, SLICE_BYTES, TEXT_BYTES).drop("text")
    signed.write.parquet(f"{root}/signed")
    signed = spark.read.parquet(f"{root}/signed")

    members = (
        signed.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("_row").alias("at"), F.min("bands").alias("bands"))
        .select("digest", "at", F.posexplode("bands").alias("band", "hash"))
    )
    shared = members.groupBy("band", "hash").agg(F.count("*").alias("n")).where("n > 1")
    members.join(shared, ["band", "hash"]).write.parquet(f"{root}/buckets")
    buckets = spark.read.parquet(f"{root}/buckets")

    texts = numbered.select(F.col("_row").alias("at"), F.col(text).cast("binary").alias("text"))
    texts = texts.join(buckets.select("at", "digest").distinct(), "at").select("digest", "text")
    sets = add_columns(texts, "text", SHINGLES, lambda: lambda texts: [shingle_sets(texts)], SLICE_BYTES)
    sets.drop("text").write.parquet(f"{root}/shingles")
    sets = spark.read.parquet(f"{root}/shingles")

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similarity(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())

    def with_partners(buckets: DataFrame, number: int) -> DataFrame:
        # A partner holds for several bands, so that a large group meets few of them.
        ranks = [F.xxhash64("digest", F.col("band") % 3, F.lit(number), F.lit(i)) for i in range(PARTNERS if number else 1)]
        first = [F.min(F.struct(rank.alias("rank"), "digest", "component")) for rank in ranks]
        chosen = buckets.groupBy("band", "hash").agg(F.array(*first).alias("chosen")).withColumn("chosen", F.explode("chosen"))
        return (
            buckets.join(chosen, ["band", "hash"])
            .where("component != chosen.component")
            .select(F.greatest("digest", "chosen.digest").alias("a"), F.least("digest", "chosen.digest").alias("b"))
            .distinct()
        )

    links, known, round_number, last = None, None, 0, False
    open_buckets = buckets.withColumn("component", F.col("digest"))
    while True:
        if last:
            pairs = close_pairs(open_buckets.select("digest", "component").distinct(), sets, least, f"{root}/rare")
        else:
            pairs = with_partners(open_buckets, round_number)
        if known is not None:
            pairs = pairs.join(known, ["a", "b"], "left_anti")
        compared = (
            pairs.join(sets.select(F.col("digest").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(sets.select(F.col("digest").alias("a"), F.col("shingles").alias("set_a")), "a")
            .select("a", "b", compare("set_a", "set_b").alias("similarity"))
        )
        path = f"{root}/compared-{round_number}"
        compared.write.parquet(path)
        compared = spark.read.schema(compared.schema).parquet(path)
        known = compared.select("a", "b") if known is None else known.union(compared.select("a", "b"))
        found = compared.where(F.col("similarity") >= least).select("a", "b")
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        if last:
            break
        last = round_number > 0 and found.count() <= WORTHWHILE * compared.count()
        grouped = buckets.join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
            "component", F.coalesce("component", "digest")
        )
        # Two members have been compared already; more may still hold a link.
        several = grouped.groupBy("band", "hash").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("of")
        )
        apart = several.where("low != high and of > 2").select("band", "hash")
        open_buckets = grouped.join(apart, ["band", "hash"]).checkpoint()
        round_number += 1
        if open_buckets.isEmpty():
            break

    component = signed.select("_row", "id", "digest").join(groups.withColumnRenamed("node", "digest"), "digest", "left")
    own = F.coalesce("component", "digest", F.col("_row").cast("string").cast("binary"))
    component = component.select("_row", "id", own.alias("component"))
    first = component.groupBy("component").agg(
        F.min("id").alias("class_id"), F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first")
    )
    decided = component.join(first, "component").select("_row", "class_id", (F.col("first._row") == F.col("_row")).alias("kept"))
    return numbered.join(decided, "_row").drop("_row")
