"""Byte-pair encoding with forced boundaries, and decoding.

Merges only ever build tokens of the vocabulary.  Two neighbouring bytes that no
token holds side by side can therefore never be merged, and a word may be cut
between them: the fragments are encoded on their own and their ids joined.
Fragments are short and recur, so a cache answers most of them, and a word of any
length takes time in proportion to its length.

Reads tokenizer files of the kind "BPE with word ends": lower case, white space
dropped, a suffix on the last symbol of each word.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer, models

from hiring_signals.llm.columns import add_columns

CACHED = 400_000  # runs of text, and as many fragments; every worker process holds its own, some 100 MB at most

ENCODED = StructType([StructField("ids", BinaryType()), StructField("decoded", StringType())])

# Characters that Python and the tokenizer file class and lower-case alike; the
# tokenizer's own splitter takes texts with others.
COMMON = re.compile("[\t\n\r -~\xa0¡-±´-¸»¿-ƿǄ-ɏ‐-‧€]*")
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


class Fragments(dict):
    """Token ids of words, as little-endian 32-bit integers, worked out on first use.

    Words are written in the file's byte alphabet, one character for each byte.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str) -> None:
        super().__init__()
        merges = [tuple(pair) for pair in merges]
        self.inner = models.BPE(vocab=vocabulary, merges=merges, cache_capacity=0)
        self.final = models.BPE(vocab=vocabulary, merges=merges, cache_capacity=0, end_of_word_suffix=suffix)
        bare = {token.removesuffix(suffix) for token in vocabulary}
        self.joinable = {pair for token in bare for pair in map(add, token, token[1:])}

    def cut(self, word: str) -> list[str]:
        """Split where two neighbouring bytes stand together in no token."""
        joined = list(map(self.joinable.__contains__, map(add, word, word[1:])))
        if all(joined):
            return [word]
        cuts = [i for i, inside in enumerate(joined, 1) if not inside]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def __missing__(self, word: str) -> bytes:
        *inner, last = self.cut(word)
        ids = [token.id for part in inner for token in self.inner.tokenize(part)]
        ids += [token.id for token in self.final.tokenize(last)]
        self[word] = packed = array("I", ids).tobytes()
        return packed


class Codec(dict):
    """Encoder and decoder of one tokenizer file; holds the ids of recent runs of text
    without white space."""

    def __init__(self, spec: str) -> None:
        super().__init__()
        content = json.loads(spec)
        model = content["model"]
        self.fragments = Fragments(model["vocab"], model["merges"], model["end_of_word_suffix"])
        whole = Tokenizer.from_str(spec)
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer  # without a third copy of the vocabulary
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        named = model["vocab"] | self.special
        self.tokens = [""] * (max(named.values()) + 1)
        for token, number in named.items():
            self.tokens[number] = token
        self.alphabet = {number: symbol for number, symbol in enumerate(self._bytes(range(256)))}

    @staticmethod
    def _bytes(values: Iterable[int]) -> str:
        """The byte alphabet: printable bytes stand for themselves, the others follow from 256 on."""
        shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [value for value in range(256) if value not in shown]
        return "".join(chr(v if v in shown else 256 + hidden.index(v)) for v in values)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian 32-bit integers; none for a null or blank text."""
        if not text:
            return b""
        if len(self) > CACHED or len(self.fragments) > CACHED:
            self.clear()
            self.fragments.clear()
        if not self.special or not self.apart.search(text):
            return self._plain(text)
        return b"".join(
            array("I", [self.special[part]]).tobytes() if part in self.special else self._plain(part)
            for part in self.apart.split(text)
        )

    def _plain(self, text: str) -> bytes:
        if not COMMON.fullmatch(text):
            text = self.normalizer.normalize_str(text)
            words = [word for word, _ in self.pre_tokenizer.pre_tokenize_str(text)]
            return b"".join(map(self.fragments.__getitem__, words))
        return b"".join(map(self.__getitem__, text.lower().split()))

    def __missing__(self, run: str) -> bytes:
        words = WORDS.findall(run)
        if not run.isascii():
            words = [word.encode().decode("latin-1").translate(self.alphabet) for word in words]
        self[run] = packed = b"".join(map(self.fragments.__getitem__, words))
        return packed

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, separated by spaces, as the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def codec(spec: str) -> Codec:
    """One codec for each Python process, kept from task to task with what it has learnt."""
    return Codec(spec)


def with_tokens(rows: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Adds ``ids`` (binary: little-endian unsigned 32-bit integers, no special
    tokens added) and ``decoded``; columns of these names are replaced.  The names
    of special tokens inside a text become these tokens.  A null, empty or blank
    text has no ids and decodes to the empty string.

    The tokenizer file is read by the calling process and sent to the executors;
    its size is fixed and does not depend on the corpus.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = rows.sparkSession.sparkContext.broadcast(file.read())

    def start():
        known = codec(spec.value)

        def work(texts: list[str | None]) -> Iterable:
            ids = [known.encode(text) for text in texts]
            return ids, [known.decode(x) for x in ids]

        return work

    return add_columns(rows, text, ENCODED, start)
