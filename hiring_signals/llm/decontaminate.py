"""Finding benchmark passages in a corpus by Wu-Manber search over words.

A shift table tells how far the search may jump after the block of words it has
just read, so most words of a clean text are never looked up.  Where no jump is
possible, the windows that end in this block are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from hiring_signals.llm.columns import add_columns, without
from hiring_signals.sources.storage import fresh_dir

WINDOW = 13
BLOCK = 3
TABLE_WORDS = 1 << 18

# Letters a-z, digits and every byte of a character outside ASCII make words; A-Z count as a-z.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)

FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hit_ranges", ArrayType(IntegerType())),
        StructField("item_ids", ArrayType(StringType())),
    ]
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class WindowTable:
    """Shift table and suffix buckets of word windows of one length."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(BLOCK, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set[str]]] = {}

    def add(self, words: list[bytes], item_id: str) -> None:
        """Add every window of an item's words."""
        last = self.length - 1
        for end in range(self.block - 1, len(words)):
            block = tuple(words[end - self.block + 1 : end + 1])
            away = max(0, last - end)
            self.shift[block] = min(away, self.shift.get(block, self.far))
            if not away:
                window = tuple(words[end - last : end + 1])
                self.ending.setdefault(block, {}).setdefault(window, set()).add(item_id)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word of each occurrence of a window, with the items that hold it."""
        shift, far, block, last = self.shift, self.far, self.block - 1, self.length - 1
        end, n = last, len(words)
        while end < n:
            key = tuple(words[end - block : end + 1])
            jump = shift.get(key, far)
            if jump:
                end += jump
                continue
            first = words[end - last]
            for window, items in self.ending[key].items():
                if window[0] == first and window == tuple(words[end - last : end + 1]):
                    yield end - last, items
                    break
            end += 1


def window_tables(
    items: Iterable[tuple[str, bytes]], window: int = WINDOW, table_words: int = TABLE_WORDS
) -> Iterator[list[WindowTable]]:
    """Tables over successive blocks of items, each block of about ``table_words`` words."""
    tables: dict[int, WindowTable] = {}
    held = 0
    for item_id, text in items:
        words = words_of(text)
        if not words:
            continue
        if held and held + len(words) > table_words:
            yield list(tables.values())
            tables, held = {}, 0
        length = min(window, len(words))
        tables.setdefault(length, WindowTable(length)).add(words, item_id)
        held += len(words)
    yield list(tables.values())


def merged(ranges: Iterable[tuple[int, int]]) -> list[int]:
    """Union of word ranges, as start, end, start, end, ..."""
    flat: list[int] = []
    for start, end in sorted(ranges):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def mark_benchmark_words(
    rows: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    table_words: int = TABLE_WORDS,
) -> DataFrame:
    """Mark the words of each text that stand in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one.  Added columns: ``n_words``; ``hit_ranges``, the marked words as
    start, end, start, end, ... (end exclusive); ``n_hit``, their number; and
    ``item_ids``, the distinct ids of items with an occurring passage as sorted
    strings.  Columns of these names are replaced.  Null and empty texts have no
    words; items without words or id match nothing; repeated items count once.

    The benchmark is read in blocks of ``table_words`` words.  One block is sent
    to the executors at a time, and each further block is one more pass over the
    texts, so neither the benchmark's size nor a long text has a limit.
    """
    spark = rows.sparkSession
    stored = benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")).dropna()
    held = without(rows, [*FOUND.names, "n_hit"])
    out, first = rows.select(*held, F.col(text).cast("binary").alias("_bytes")), True
    for tables in window_tables(map(tuple, stored.toLocalIterator()), window, table_words):
        if not first:
            path = fresh_dir(spark, "benchmark-pass")
            out.write.parquet(path)
            out = spark.read.schema(out.schema).parquet(path)
        found = _search(out, spark.sparkContext.broadcast(tables))
        out = found if first else _joined(found)
        first = False
    ends = F.transform(F.col("hit_ranges"), lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return out.withColumn("n_hit", F.aggregate(ends, F.lit(0).cast("long"), lambda a, x: a + x)).drop("_bytes")


def _search(rows: DataFrame, tables) -> DataFrame:
    """Add the finds of one block of items; finds of earlier blocks move to ``_before``."""
    if "item_ids" in rows.columns:
        rows = rows.withColumn("_before", F.struct("hit_ranges", "item_ids"))

    def start():
        def work(texts):
            n_words, hit_ranges, item_ids = [], [], []
            for text in texts:
                words = words_of(text)
                ranges, items = [], set()
                for table in tables.value:
                    for at, found in table.search(words):
                        ranges.append((at, at + table.length))
                        items |= found
                n_words.append(len(words))
                hit_ranges.append(merged(ranges))
                item_ids.append(sorted(items))
            return n_words, hit_ranges, item_ids

        return work

    return add_columns(rows, "_bytes", FOUND, start)


def _joined(rows: DataFrame) -> DataFrame:
    """Unite the finds of the last block with those before it."""

    def pairs(flat):
        firsts = F.filter(flat, lambda x, i: i % 2 == 0)
        lasts = F.filter(flat, lambda x, i: i % 2 == 1)
        return F.arrays_zip(firsts.alias("a"), lasts.alias("b"))

    ranges = F.array_sort(F.concat(pairs(F.col("_before.hit_ranges")), pairs(F.col("hit_ranges"))))
    united = F.aggregate(
        ranges,
        F.array().cast("array<int>"),
        lambda flat, r: F.when(
            (F.size(flat) > 0) & (r["a"] <= F.element_at(flat, -1)),
            F.concat(
                F.slice(flat, 1, F.greatest(F.size(flat) - 1, F.lit(0))),
                F.array(F.greatest(F.element_at(flat, -1), r["b"])),
            ),
        ).otherwise(F.concat(flat, F.array(r["a"], r["b"]))),
    )
    items = F.array_sort(F.array_union("_before.item_ids", "item_ids"))
    return rows.withColumns({"hit_ranges": united, "item_ids": items}).drop("_before")


def contaminated(n_hit="n_hit", n_words="n_words"):
    """Whether at least a twentieth of a text's words stand in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
