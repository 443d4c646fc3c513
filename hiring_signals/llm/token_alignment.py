"""Alignment of the tokens that two tokenizers make of the same text.

The first tokenizer is a byte-level one (``tokenizers`` file), the second a
SentencePiece model.  Both name the span of text that each token covers; where such
spans end, the byte offsets are certain, and these are the coarse cuts.  Several
tokens may share one character (parts of it, or single bytes), and between two cuts
their ends follow from the bytes that the tokens decode to.  Where tokens of both end
at the same byte, a group ends: two groups never share a byte.

Neither tokenizer joins anything across a single space between two visible
characters.  Texts are cut there, and each fragment is aligned once in a chunk of
documents, however often it recurs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hiring_signals.llm.bpe import Codec
from hiring_signals.llm.columns import slices, without
from hiring_signals.sources.storage import fresh_dir

CHUNK_BYTES = 64 << 20  # of text that share one dictionary of fragments
CHUNK_FRAGMENTS = 600_000

# Visible characters that neither tokenizer treats as white space.
SOLID = "!-~¡-ᙿḀ-῿‐-‧‰-⁞⁰-▀▂-⿿、-퟿\U00010000-\U0010ffff"
CUT = re.compile(f"(?<=[{SOLID}]) (?=[{SOLID}])")
APART = re.compile(f"[{SOLID}](.*[{SOLID}])?", re.DOTALL)  # may stand beside other fragments

TOTALS = ["n_a", "n_b", "n_groups", "n_links"]
SPACE = "▁"  # how SentencePiece writes a space


def exact_ends(lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Byte offset at which each token ends.

    ``lengths`` are the tokens' own bytes, ``starts`` and ``ends`` the byte offsets of
    the characters that they belong to.  A span is a coarse cut where it is not empty
    and the next token begins behind it; from there on the lengths are counted.
    """
    if not len(lengths):
        return np.zeros(0, np.int64)
    certain = (np.append(starts[1:], ends[-1]) == ends) & (ends > starts)
    total, last = np.cumsum(lengths), np.maximum.accumulate(np.where(certain, np.arange(len(ends)), -1))
    return total + np.where(last >= 0, ends[last] - total[last], 0)


def table(rows: Iterator[tuple], n: int, width: int) -> np.ndarray:
    """The numbers of ``n`` tuples, one row for each."""
    return np.fromiter(chain.from_iterable(rows), np.int64, n * width).reshape(n, width)


def in_both(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Offsets that occur in both arrays, in order; none is negative."""
    seen = np.zeros((2, max(first.max(initial=0), second.max(initial=0)) + 1), bool)
    seen[0, first], seen[1, second] = True, True
    return np.flatnonzero(seen[0] & seen[1])


PLACE = attrgetter("id", "begin", "end")


class Aligner:
    """Aligns fragments of text, each with a space before it."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        back = {symbol: byte for byte, symbol in enumerate(Codec._bytes(range(256)))}
        entries = {number: token for token, number in self.first.get_vocab().items()}
        self.bytes_a = [bytes(back.get(x, 0) for x in entries.get(i, "")) for i in range(max(entries) + 1)]
        named = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(named)
        ]
        self.names = [*map(str, range(max(len(self.bytes_a), len(self.bytes_b))))]
        self.lengths_a, self.lengths_b = (np.array([*map(len, x)], np.int64) for x in (self.bytes_a, self.bytes_b))

    def align(self, fragments: list[str]) -> Iterator[tuple]:
        """(valid, tokens of the first, of the second, groups, id pairs that end together) of each fragment."""
        text = " " + " ".join(fragments)
        data = text.encode()
        encoding = self.first.encode(text, add_special_tokens=False)
        ids_a, spans = np.array(encoding.ids, np.int64), table(encoding.offsets, len(encoding), 2)
        if len(data) > len(text):
            leads = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            spans = np.append(leads, len(data))[spans]
        pieces = self.second.encode(text[1:], return_type="proto").pieces
        ids_b, begins, ends = table(map(PLACE, pieces), len(pieces), 3).T.copy()
        begins, ends = begins + 1, ends + 1
        begins[:1], ends_a = 0, exact_ends(self.lengths_a[ids_a], *spans.T)
        ends_b = exact_ends(self.lengths_b[ids_b], begins, ends)

        borders = np.cumsum([len(x.encode()) + 1 for x in fragments])
        tokens_a, tokens_b = (np.searchsorted(np.maximum.accumulate(x), borders, "right") for x in (ends_a, ends_b))
        valid = self._equal(self.bytes_a, ids_a, tokens_a, data, borders) & self._equal(self.bytes_b, ids_b, tokens_b, data, borders)

        together = in_both(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, together), np.searchsorted(ends_b, together)
        pairs = ids_a[at_a] << 32 | ids_b[at_b]
        names_a, names_b = ([*map(self.names.__getitem__, x.tolist())] for x in (ids_a, ids_b))
        stops_a, stops_b = (at_a + 1).tolist(), (at_b + 1).tolist()
        groups = [
            f"{names_a[i]}|{names_b[k]}" if j - i == 1 == l - k else f"{','.join(names_a[i:j])}|{','.join(names_b[k:l])}"
            for i, j, k, l in zip([0, *stops_a], stops_a, [0, *stops_b], stops_b)
        ]
        last = np.searchsorted(together, borders, "right").tolist()
        n_a, n_b = np.diff(tokens_a, prepend=0).tolist(), np.diff(tokens_b, prepend=0).tolist()
        for i, (start, stop) in enumerate(zip([0, *last], last)):
            yield valid[i], n_a[i], n_b[i], ";".join(groups[start:stop]), pairs[start:stop]

    @staticmethod
    def _equal(decoded: list[bytes], ids: np.ndarray, stops: np.ndarray, data: bytes, borders: np.ndarray) -> np.ndarray:
        """Whether the tokens of each fragment decode to its bytes."""
        parts = [decoded[i] for i in ids.tolist()]
        if b"".join(parts) == data:
            return np.ones(len(borders), bool)
        stops, borders = [0, *stops.tolist()], [0, *borders.tolist()]
        return np.array([b"".join(parts[i:j]) == data[k:l] for i, j, k, l in zip(stops, stops[1:], borders, borders[1:])])


class Chunk:
    """The distinct fragments of some documents, numbered as they appear."""

    def __init__(self, aligner: Aligner, number: int) -> None:
        self.aligner, self.number, self.size = aligner, number, 0
        self.codes, self.groups, self.pairs = defaultdict(), [], []
        self.codes.default_factory = self.codes.__len__  # a new fragment gets the next number
        self.sizes = np.zeros((0, 4), np.int64)  # valid, n_a, n_b, n_links of each fragment
        self.uses = np.zeros(0, np.int64)

    def add(self, texts: list[str | None], digest: bool) -> list:
        """Totals, groups and packed fragment numbers of each text."""
        codes, known = self.codes, len(self.codes)
        numbers = [[*map(codes.__getitem__, CUT.split(text))] if text else [] for text in texts]
        self._align([*codes][known:] if len(codes) > known else [])
        counts = [len(x) for x in numbers]
        flat = np.fromiter(chain.from_iterable(numbers), np.int64, sum(counts))
        running = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.sizes[flat], axis=0)])
        stops = np.cumsum(counts)
        totals = running[stops] - running[stops - counts]
        whole = (totals[:, 0] == counts) & (np.array(counts) > 0)
        self.uses += np.bincount(flat[np.repeat(whole, counts)], minlength=len(codes))
        totals[~whole] = 0
        self.size += sum(len(text) for text in texts if text)
        joined = [";".join(map(self.groups.__getitem__, x)) if fine else "" for x, fine in zip(numbers, whole)]
        if digest:
            joined = [sha256(x.encode()).hexdigest() if x else "" for x in joined]
        packed = [np.array(x if fine else [], np.uint32).tobytes() for x, fine in zip(numbers, whole)]
        return [totals[:, 1], totals[:, 2], totals[:, 3], totals[:, 3], joined, packed]

    def _align(self, fragments: list[str]) -> None:
        beside = [x for x in fragments if APART.fullmatch(x)]
        found = dict(zip(beside, self.aligner.align(beside))) if beside else {}
        rows = [found.get(x) or next(self.aligner.align([x])) for x in fragments]
        self.groups += [row[3] for row in rows]
        self.pairs += [row[4] for row in rows]
        sizes = np.array([(row[0], row[1], row[2], len(row[4])) for row in rows], np.int64).reshape(-1, 4)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(rows), np.int64)])

    def full(self) -> bool:
        return self.size >= CHUNK_BYTES or len(self.codes) >= CHUNK_FRAGMENTS

    def dictionary(self) -> list:
        """Distinct id pairs, how many links hold each, and the pairs of each fragment by number."""
        links = self.sizes[:, 3]
        pairs, which = np.unique(np.concatenate([np.zeros(0, np.int64), *self.pairs]), return_inverse=True)
        uses = np.bincount(which, np.repeat(self.uses, links), len(pairs)).astype(np.int64)
        return [pairs.tobytes(), uses.tobytes(), which.astype(np.uint32).tobytes(), links.astype(np.uint32).tobytes()]


DICTIONARY = ["pairs", "uses", "which", "links"]


def _encoded(rows: DataFrame, text: str, kept: list[str], byte_level: str, pieces: bytes, digest: bool) -> DataFrame:
    """One row for each document, and one with the dictionary of each chunk."""
    name = "groups_sha256" if digest else "groups"
    own = [StructField(x, rows.schema[x].dataType) for x in kept]
    added = [StructField(x, LongType()) for x in TOTALS] + [StructField(name, StringType()), StructField("fragments", BinaryType())]
    schema = StructType(own + added + [StructField("chunk", LongType())] + [StructField(x, BinaryType()) for x in DICTIONARY])
    types = [to_arrow_type(field.dataType) for field in schema]
    files = rows.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def batch(columns: list, n: int) -> pa.RecordBatch:
        arrays = [pa.nulls(n, kind) if x is None else x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(columns, types)]
        return pa.RecordBatch.from_arrays(arrays, names=schema.names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(*files.value), TaskContext.get().partitionId() << 32
        chunk = Chunk(aligner, number)
        closed = lambda: batch([None] * (len(own) + len(added)) + [[chunk.number], *([x] for x in chunk.dictionary())], 1)
        for given in batches:
            for part in slices(given, text, 1 << 20):
                columns = [part.column(x) for x in kept] + chunk.add(part.column(text).to_pylist(), digest)
                yield batch([*columns, [chunk.number] * len(part), *[None] * len(DICTIONARY)], len(part))
                if chunk.full():
                    yield closed()
                    chunk = Chunk(aligner, chunk.number + 1)
        yield closed()

    return rows.mapInArrow(work, schema)


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The id pairs of each chunk, with their places in its dictionary."""
    for given in batches:
        for chunk, pairs, uses in zip(*(given.column(x).to_pylist() for x in ("chunk", "pairs", "uses"))):
            pairs, uses = np.frombuffer(pairs, np.int64), np.frombuffer(uses, np.int64)
            place = np.flatnonzero(uses)
            columns = [np.full(len(place), chunk), place, pairs[place] >> 32, pairs[place] & 0xFFFFFFFF, uses[place]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["chunk", "place", "a", "b", "uses"])


def _settled(names: list[str]):
    """Sum the corpus-wide counts over the links of each document in a chunk."""

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])

    def work(rows: pa.Table, values: pa.Table) -> pa.Table:
        is_document = rows.column("pairs").is_null()
        entry, documents = rows.filter(rows.column("pairs").is_valid()), rows.filter(is_document)
        which, links, pairs = (np.frombuffer(entry.column(x)[0].as_py(), kind) for x, kind in (("which", np.uint32), ("links", np.uint32), ("pairs", np.int64)))
        packed = documents.column("fragments").to_pylist()
        flat = np.frombuffer(b"".join(packed), np.uint32)
        stops = np.cumsum([len(x) // 4 for x in packed], dtype=np.int64)
        starts, of_fragment = np.concatenate([[0], stops[:-1]]).astype(np.int64), running(links)
        result = documents.select(names)
        for name in ("best", "count"):
            value = np.zeros(len(pairs), np.int64)
            value[values.column("place").to_numpy()] = values.column(name).to_numpy()
            of_link = running(value[which])
            of_text = running((of_link[of_fragment[1:]] - of_link[of_fragment[:-1]])[flat])
            sums = of_text[stops] - of_text[starts]
            result = result.append_column({"best": "n_best", "count": "count_sum"}[name], pa.array(sums, pa.int64()))
        return result

    return work


def align_tokens(rows: DataFrame, byte_level_path: str, pieces_path: str, text: str = "text", digest: bool = False) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) in every text.

    A reads each text with a space before it, as B adds one itself; the names of special
    tokens are plain text.  Adds, and replaces columns of these names:

    * ``n_a``, ``n_b``: number of tokens;
    * ``n_groups``: number of groups, the smallest runs of tokens that cover the same bytes;
    * ``groups``: their ids, as ``a1,a2|b1;a3|b2,b3`` (with ``digest`` its SHA-256 as ``groups_sha256``);
    * ``n_links``: number of token pairs that end at the same byte;
    * ``n_best``: links whose id pair is, over all texts, the most frequent one of its B id, ties included;
    * ``count_sum``: sum over the links of how many links of all texts hold the same id pair.

    A text that is null or empty, or that one of the two does not keep byte by byte, has
    no tokens: zeros and an empty string.  Equal rows stay apart.

    Each task encodes chunks of documents and stores, for each chunk, the distinct id
    pairs with their number of links.  Only these pairs are grouped over the corpus, so a
    frequent pair arrives once from a chunk.  Both tokenizer files are sent to the
    executors; their size does not depend on the corpus.
    """
    spark, name = rows.sparkSession, "groups_sha256" if digest else "groups"
    with open(byte_level_path, encoding="utf-8") as first, open(pieces_path, "rb") as second:
        files = first.read(), second.read()
    results = [*TOTALS, name, "n_best", "count_sum"]
    kept = without(rows, [*results, "fragments", "chunk", *DICTIONARY])
    own = [x for x in kept if x != text]
    root = fresh_dir(spark, "token-alignment")
    _encoded(rows.select(*kept), text, own, *files, digest).write.parquet(root)
    encoded = spark.read.parquet(root)

    pairs = encoded.where("pairs is not null").select("chunk", "pairs", "uses")
    pairs = pairs.mapInArrow(_exploded, "chunk long, place long, a long, b long, uses long")
    counts = pairs.groupBy("a", "b").agg(F.sum("uses").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))  # a B id meets each A id once
    values = pairs.join(counts.withColumn("best", best.cast("long")), ["a", "b"]).select("chunk", "place", "count", "best")
    names = [*own, *TOTALS, name]
    schema = StructType([encoded.schema[x] for x in names] + [StructField(x, LongType()) for x in ("n_best", "count_sum")])
    return encoded.groupBy("chunk").cogroup(values.groupBy("chunk")).applyInArrow(_settled(names), schema)
