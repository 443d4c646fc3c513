"""How quality filters interact: what each removes, alone and behind the others.

Four filters look at one text alone.  The fifth removes texts that occur more than
once, and finds them with radix tries: a trie holds whole texts, their common
prefixes stored once, and each terminal keeps the row that comes first.  Texts are
dealt by their hash, so equal texts meet, and enter a trie in the order of their prefixes.
What is left of a row is a mask of the filters that it fails; all orders of the
filters are worked out from the number of rows with each mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from hiring_signals.llm.columns import slices

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT = 50  # distinct words among all words, per cent
MAX_CAPITALS = 2  # capital letters A-Z among all characters, per cent
SYMBOLS = b"#$%&*|"

PREFIX = 64  # bytes by which texts are sorted before they enter a trie; texts that share them are sorted by a hash
LOCAL_BYTES = 8 << 20  # texts in a trie that merges copies before they are moved
TRIE_BYTES = 64 << 20

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUED = bytes(range(0x80, 0xC0))  # bytes that do not begin a character


def own_failures(text: bytes) -> int:
    """Mask of the filters A to D that a text fails: few words, few distinct ones, many capitals, symbols."""
    words = text.split()  # bytes are split at ASCII white space only
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text if text.isascii() else text.translate(None, CONTINUED))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS * characters) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


class Trie:
    """A compressed trie over bytes.  A node is [label, children by first byte, first row]."""

    def __init__(self) -> None:
        self.root, self.size = [b"", {}, None], 0

    def insert(self, text: bytes, row: tuple) -> tuple | None:
        """Add a row under its text; returns the row that is not the first there, if there are two."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self.size += len(text) - at
            label = child[0]
            if not text.startswith(label, at):
                shared = common_prefix(label, text[at : at + len(label)])
                middle = [label[:shared], {label[shared]: child}, None]
                child[0] = label[shared:]
                node[1][text[at]] = child = middle
            node, at = child, at + len(child[0])
        if node[2] is None:
            node[2] = row
            return None
        node[2], later = min(node[2], row), max(node[2], row)
        return later

    def first_rows(self) -> Iterator[tuple[bytes, tuple]]:
        """Each text with its first row."""
        open_nodes = [(b"", self.root)]
        while open_nodes:
            prefix, node = open_nodes.pop()
            text = prefix + node[0]
            if node[2] is not None:
                yield text, node[2]
            open_nodes += [(text, child) for child in node[1].values()]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


MASKED = ["absent", "id", "unnamed", "part", "mask", "text"]


def _merged(limit: int, fresh: bool, schema: StructType):
    """Put texts into tries and mark all rows but the first of each text.

    Marked rows lose their text; they are done.  A trie that has grown beyond ``limit``
    is read out and replaced where ``spread`` changes, so equal texts that stand side by
    side never part.  ``fresh`` rows still need their other marks.
    """
    repeated = 1 << FILTERS.index("E")

    def batch(rows: list[tuple], texts: list[bytes | None]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * 5
        kinds = [pa.bool_(), pa.int64(), pa.bool_(), pa.string(), pa.int32()]
        arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(texts, pa.binary())], names=schema.names)

    def read_out(trie: Trie) -> Iterator[pa.RecordBatch]:
        rows, texts, held = [], [], 0
        for text, row in trie.first_rows():
            rows.append(row)
            texts.append(text if fresh else None)
            held += len(text) if fresh else 0
            if held > 1 << 20 or len(rows) >= 10_000:
                yield batch(rows, texts)
                rows, texts, held = [], [], 0
        yield batch(rows, texts)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = Trie(), None
        for given in batches:
            for part in slices(given, "text", 2 << 20):
                done = []
                columns = [part.column(x).to_pylist() for x in (*MASKED, "spread")]
                for absent, number, unnamed, name, mask, text, spread in zip(*columns):
                    if trie.size > limit and spread != last:
                        yield from read_out(trie)
                        trie = Trie()
                    last = spread
                    row = (absent, number, unnamed, name, own_failures(text) if fresh else mask)
                    later = row if text is None else trie.insert(text, row)
                    if later is not None:
                        done.append((*later[:4], later[4] | repeated))
                yield batch(done, [None] * len(done))
        yield from read_out(trie)

    return work


def filter_failures(rows: DataFrame, order: str, part: str, text: str = "text") -> DataFrame:
    """Mask of the filters that each row fails: columns ``id``, ``part`` and ``mask``.

    Bit 0 stands for filter A, bit 4 for E.  E holds for a row whose text occurs in an
    earlier row, by ``order`` (a whole number; nulls last), then ``part`` (nulls last).  Of
    rows that are equal in all this, one is the first.  A null text counts as empty.

    Copies meet in a small trie inside each task first, so a text that fills a third of the
    corpus is moved a few times only.  The others are dealt by a hash of the whole text, which
    divides them evenly even where many begin alike.  Ranges of prefixes would have to be found
    first, by reading and marking all texts once more.
    """
    kinds = dict(absent="boolean", id="long", unnamed="boolean", part="string", mask="int", text="binary")
    schema = StructType().fromDDL(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    given = rows.select(
        F.col(order).isNull().alias("absent"),
        F.coalesce(F.col(order).cast("long"), F.lit(0)).alias("id"),
        F.col(part).isNull().alias("unnamed"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.lit(0).alias("mask"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
        F.monotonically_increasing_id().alias("spread"),
    )
    local = given.mapInArrow(_merged(LOCAL_BYTES, True, schema), schema)
    dealt = local.withColumn("spread", F.when(F.col("text").isNull(), F.xxhash64("id")).otherwise(F.xxhash64("text")))
    dealt = dealt.repartition("spread").sortWithinPartitions(F.substring("text", 1, PREFIX), "spread")
    merged = dealt.mapInArrow(_merged(TRIE_BYTES, False, schema), schema)
    own = lambda name, missing: F.when(~F.col(missing), F.col(name)).alias(name)
    return merged.select(own("id", "absent"), own("part", "unnamed"), "mask")


RESULT = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_orders(counts: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, for each ``part``.

    ``counts`` has for each ``part`` and ``mask`` the number of rows ``n``, and of those
    among them that are ``good`` and ``toxic``.
    """
    steps = [(order, i) for order in permutations(range(len(FILTERS))) for i in range(len(order))]
    names = ["".join(FILTERS[x] for x in order) for order, _ in steps]
    own = np.array([1 << order[i] for order, i in steps])[:, None]
    before = np.array([sum(1 << x for x in order[:i]) for order, i in steps])[:, None]
    masks = np.arange(1 << len(FILTERS))[None, :]
    fails, earlier = masks & own > 0, masks & before > 0
    sizes = np.array([max(1, int(mask).bit_count()) for mask in masks[0]])
    # In all orders together, each of the filters that a row fails comes first equally often.
    shares = fails * (factorial(len(FILTERS)) // sizes)
    of_all = [masks & (before | own) == 0, fails & ~earlier, fails & earlier, masks == own]
    schema = StructType(
        [StructField("part", StringType()), StructField("filter_order", StringType()), StructField("step", IntegerType())]
        + [StructField(name, LongType()) for name in RESULT]
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for part, entries in zip(given.column("part").to_pylist(), given.column("entries").to_pylist()):
                held = np.zeros((3, masks.size), np.int64)
                for entry in entries:
                    held[:, entry["mask"]] = entry["n"], entry["good"], entry["toxic"]
                values = [x @ held[0] for x in of_all] + [of_all[1] @ held[1], of_all[1] @ held[2], shares @ held[0]]
                columns = [pa.array([part] * len(steps), pa.string()), pa.array(names), pa.array([i + 1 for _, i in steps], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(x, pa.int64()) for x in values], names=schema.names)

    entries = F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("entries")  # one for each mask
    return counts.groupBy("part").agg(entries).mapInArrow(work, schema)


def audit_filters(rows: DataFrame, labels: DataFrame, order: str, part: str, text: str = "text") -> DataFrame:
    """What each filter removes in every order of the filters, for each value of ``part``.

    ``labels`` has the columns ``order``, ``quality`` and ``toxic``; a row counts as good or
    toxic if any label of its id is 1.  A null ``part`` is reported as the empty string.  One row
    for each part, ``filter_order`` and ``step``; the filter is the letter at that step:

    * ``kept``: rows left after this step, ``removed``: rows that it takes away;
    * ``redundant``: rows that fail it but were gone before; ``unique_fails``: rows that fail nothing else;
    * ``good_lost`` and ``toxic_lost``: removed rows with these labels;
    * ``shapley``: rows that the filter removes in all orders together.
    """
    failures = filter_failures(rows, order, part, text)
    is_one = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).cast("long").alias(name)
    labelled = labels.select(F.col(order).cast("long").alias("id"), "quality", "toxic").groupBy("id").agg(is_one("quality"), is_one("toxic"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    counts = (
        failures.join(labelled, "id", "left")
        .groupBy(F.coalesce("part", F.lit("")).alias("part"), "mask")
        .agg(F.count("*").alias("n"), total("quality").alias("good"), total("toxic").alias("toxic"))
    )
    return audit_orders(counts)
