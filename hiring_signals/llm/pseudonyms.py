"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A keyed Feistel network permutes all values of one format among themselves: a
valid card number becomes another valid card number, a date another date.  Equal
values therefore stay equal across documents, however they are punctuated, while
only the holder of the key can lead them back.
"""

from __future__ import annotations

import re
import string
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv4Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x250)) if c.isalpha())  # Latin letters beyond a-z
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# A value never begins or ends inside a longer word or number.
FORMATS = {
    "email": r"(?<![\w.%+À-ɏ-])[A-Za-z0-9À-ɏ][\w.%+À-ɏ-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "iso_date": r"(?<![\w-])(?:\d{4}-\d\d-\d\d(?:(?=T\d\d:)|(?![\w-]))|(?<!/)\d{4}/\d\d/\d\d(?![\w/]))",
    "date": r"(?<![\w/.])\d{1,2}([/.])\d{1,2}\1\d{4}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w+])(?:\d(?:[ -]?\d){12,18}|(?<!\.)\d{4}(?:\.\d{4}){3})(?!\w)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)",
}
VALUES = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in FORMATS.items()).replace(r"\1", r"(?P=mark)").replace("([/.])", "(?P<mark>[/.])"), re.ASCII)

# Kinds whose length varies, so that a match may reach into the number or word behind the value.
OPEN_ENDED = {kind: re.compile(FORMATS[kind], re.ASCII) for kind in ("iban", "card", "phone")}
SEPARATOR = re.compile(r"[ .-]")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of the numbers below ``size``.

    Each round moves one half of the number by a hash of the other.  The halves
    span a little more than ``size``; a result beyond it is permuted again.
    """
    low = isqrt(size - 1) + 1
    high = -(-size // low)
    while True:
        left, right = divmod(value, low)
        for number in range(ROUNDS):
            half = right if number % 2 == 0 else left
            mixed = blake2b(f"{kind}:{size}:{number}:{half}".encode(), key=key, digest_size=16).digest()
            if number % 2 == 0:
                left = (left + int.from_bytes(mixed)) % high
            else:
                right = (right + int.from_bytes(mixed)) % low
        value = left * low + right
        if value < size:
            return value


def luhn(digits: str) -> int:
    """Luhn sum modulo 10; 0 for a valid number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _digits(digits: str, key: bytes, kind: str) -> str:
    return f"{permute(int(digits), 10 ** len(digits), key, kind):0{len(digits)}d}" if digits else ""


def _refill(text: str, symbols: str) -> str:
    """``text`` with its digits and letters replaced by ``symbols`` in turn."""
    following = iter(symbols)
    return "".join(next(following) if c.isalnum() else c for c in text)


def _email(text: str, key: bytes) -> str | None:
    """Permute the part before the @ among those with letters, accented letters and digits in the same places."""
    name, _, domain = text.partition("@")
    symbols = [c.lower() if c.isascii() else c for c in name if c.isalnum()]
    alphabets = [string.digits if c.isdigit() else string.ascii_lowercase if c.isascii() else ACCENTED for c in symbols]
    value, size = 0, 1
    for alphabet, c in zip(alphabets, symbols):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, key, "email"), []
    for alphabet in reversed(alphabets):
        value, symbol = divmod(value, len(alphabet))
        out.append(alphabet[symbol])
    return f"{_refill(name, reversed(out))}@{domain}"


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return None
    return str(IPv4Address(permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip")))


def _day(year: str, month: str, day: str, key: bytes) -> date | None:
    try:
        value = date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= value <= LAST_DAY:
        return None
    return date.fromordinal(FIRST_DAY + permute(value - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))


def _iso_date(text: str, key: bytes) -> str | None:
    moved = _day(*re.split("[-/]", text), key)
    return moved and _refill(text, f"{moved:%Y%m%d}")


def _date(text: str, key: bytes) -> str | None:
    """Day first, or month first where only this is a date."""
    mark = text[-5]
    a, b, year = text.split(mark)
    if moved := _day(year, b, a, key):
        return f"{moved:%d{mark}%m{mark}%Y}"
    moved = _day(year, a, b, key)
    return moved and f"{moved:%m{mark}%d{mark}%Y}"


def _ssn(text: str, key: bytes) -> str | None:
    area, group, serial = text.split("-")
    if area in ("000", "666") or area >= "900" or group == "00" or serial == "0000":
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    value, serial = divmod(permute(value, len(areas) * 99 * 9999, key, "ssn"), 9999)
    area, group = divmod(value, 99)
    return f"{areas[area]:03d}-{group + 1:02d}-{serial + 1:04d}"


def _iban(text: str, key: bytes) -> str | None:
    """Keep the country and the bank's letters, permute the digits, set the check digits anew."""
    plain = text.replace(" ", "")
    number = lambda account, check: int("".join(str(int(c, 36)) for c in account + plain[:2] + check))
    if number(plain[4:], plain[2:4]) % 97 != 1:
        return None
    moved = iter(_digits("".join(filter(str.isdigit, plain[4:])), key, "iban"))
    account = "".join(next(moved) if c.isdigit() else c for c in plain[4:])
    return _refill(text, f"{plain[:2]}{98 - number(account, '00') % 97:02d}{account}")


def _card(text: str, key: bytes) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    if luhn(digits):
        return None
    moved = _digits(digits[:-1], key, "card")
    return _refill(text, moved + str(-luhn(moved + "0") % 10))


def _phone(text: str, key: bytes) -> str | None:
    """Numbers with a country code, an area in brackets or the form 555-555-5555; the code stays."""
    if not (text.startswith("+") or "(" in text or re.fullmatch(r"\d{3}([ .-])\d{3}\1\d{4}", text)):
        return None
    code = re.match(r"(?:\+\d{1,3}(?=\D))?", text)[0]
    digits = "".join(filter(str.isdigit, text[len(code) :]))
    return code + _refill(text[len(code) :], _digits(digits, key, "phone")) if 7 <= len(digits) <= 15 else None


@lru_cache(maxsize=50_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None when it is not valid in its format."""
    return globals()[f"_{kind}"](value, key)


def valid_value(kind: str, value: str, key: bytes) -> tuple[str, str, str] | None:
    """Kind, text and pseudonym of the longest valid value that ``value`` begins with.

    Shorter forms end at a separator, as in a card number followed by its expiry date.
    """
    if kind not in OPEN_ENDED:
        new = pseudonym(kind, value, key)
        return new and (kind, value, new)
    for end in [len(value), *reversed([mark.start() for mark in SEPARATOR.finditer(value)])]:
        for other in ("card", "phone") if kind == "card" else (kind,):
            if OPEN_ENDED[other].fullmatch(value, 0, end) and (new := pseudonym(other, value[:end], key)):
                return other, value[:end], new
    return None


def replace_values(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """A text with pseudonyms, and kind, start and end of each value in the original."""
    out, done, found, at = [], 0, [], 0
    while match := VALUES.search(text, at):
        start = match.start()
        at = start + 1  # a valid value may begin inside one that is not
        if valid := valid_value(match.lastgroup if match.lastgroup != "mark" else "date", match[0], key):
            kind, value, new = valid
            out += [text[done:start], new]
            at = done = start + len(value)
            found.append((kind, start, done))
    return "".join([*out, text[done:]]), found


def with_pseudonyms(rows: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace personal values in every whole text.

    Covers e-mail and IPv4 addresses, dates from 1900 to 2099, US social security
    numbers, IBANs, payment cards and phone numbers.  Values that fail their
    format's check (Luhn, modulo 97, calendar, ranges) are left as they are.
    Adds ``replaced``, an array of kind, start and end (code points of the old
    text, end exclusive); a column of this name is replaced.  A null text stays
    null with an empty array.
    """

    @F.arrow_udf("struct<text: string, replaced: array<struct<kind: string, start: int, end: int>>>")
    def replace(texts: pa.Array) -> pa.Array:
        done = [replace_values(value.as_py(), key) if value.is_valid else (None, []) for value in texts]
        spans = [[dict(zip(("kind", "start", "end"), span)) for span in found] for _, found in done]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array([new for new, _ in done], pa.string()), pa.array(spans, kind)], ["text", "replaced"])

    # Every value has a digit or an @; other texts need not leave the JVM.
    suspect = F.when(F.col(text).rlike("[0-9@]"), F.col(text))
    names = [name for name in rows.columns if name.lower() != "replaced"]
    done = rows.select(*names, replace(suspect).alias("replaced"))
    new = F.coalesce("replaced.text", F.col(text)).alias(text)
    return done.select(*[new if name == text else name for name in names], F.col("replaced.replaced").alias("replaced"))
