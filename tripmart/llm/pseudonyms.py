"""Format-preserving pseudonyms for personal data in texts."""

from __future__ import annotations

import datetime
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX_ALPHABETS = ("0123456789", "abcdef", "ABCDEF")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers 0 to ``size`` - 1.

    A Feistel network over two halves of about equal range permutes a domain that
    is slightly larger; results beyond ``size`` go through it again. ``kind``
    separates the permutations of different formats.
    """
    low = isqrt(size - 1) + 1
    high = -(-size // low)
    label = f"{kind}:{size}:".encode()
    while True:
        left, right = divmod(value, low)
        for number in range(ROUNDS):
            if number % 2:
                mixed = blake2b(label + b"%d:%d" % (number, left), key=key, digest_size=32).digest()
                right = (right + int.from_bytes(mixed)) % low
            else:
                mixed = blake2b(label + b"%d:%d" % (number, right), key=key, digest_size=32).digest()
                left = (left + int.from_bytes(mixed)) % high
        value = left * low + right
        if value < size:
            return value


def permute_parts(parts: list[tuple[int, int]], key: bytes, kind: str) -> list[int]:
    """Permute a tuple of digits, each given as (value, base), as one number."""
    value = 0
    for digit, base in parts:
        value = value * base + digit
    value = permute(value, prod(base for _, base in parts), key, kind)
    out = []
    for _, base in reversed(parts):
        value, digit = divmod(value, base)
        out.append(digit)
    return out[::-1]


def permute_characters(text: str, key: bytes, kind: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Permute ``text`` within its pattern: characters of an alphabet stay in it,
    all others stay as they are."""
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    if not places:
        return text
    pattern = kind + "".join(str(alphabets.index(a)) for _, a in places)
    moved = permute_parts([(a.index(text[i]), len(a)) for i, a in places], key, pattern)
    out = list(text)
    for (i, a), digit in zip(places, moved):
        out[i] = a[digit]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(match: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", match[0])
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    moved = permute_characters(digits[:-1], key, "card")
    fresh = iter(moved + luhn_digit(moved))
    return re.sub(r"\d", lambda _: next(fresh), match[0])


def _address(match: re.Match, key: bytes) -> str | None:
    octets = match[0].split(".")
    if any(int(o) > 255 or str(int(o)) != o for o in octets):
        return None
    spans = [{1: (0, 10), 2: (10, 90), 3: (100, 156)}[len(o)] for o in octets]  # first value, number of values
    kind = "address" + "".join(str(len(o)) for o in octets)
    moved = permute_parts([(int(o) - low, n) for o, (low, n) in zip(octets, spans)], key, kind)
    return ".".join(str(low + m) for (low, _), m in zip(spans, moved))


@cache
def _days(month_digits: int, day_digits: int) -> list[int]:
    """The days, counted from the first one, whose month and day have so many digits."""
    days = [datetime.date.fromordinal(FIRST_DAY + i) for i in range(DAYS)]
    return [i for i, day in enumerate(days) if (len(str(day.month)), len(str(day.day))) == (month_digits, day_digits)]


def _date(match: re.Match, key: bytes) -> str | None:
    """A date as another one whose month and day need as many digits, written the same
    way. It depends on the day alone, not on how it is written: year first, day first,
    or month first where that is the only reading."""
    if match["y"]:
        parts, mark, readings = (match["y"], match["m"], match["d"]), match["s"], ("ymd",)
    else:
        parts, mark, readings = (match["d2"], match["m2"], match["y2"]), match["s2"], ("dmy", "mdy")
    for order in readings:
        part = dict(zip(order, map(int, parts)))
        try:
            day = datetime.date(part["y"], part["m"], part["d"])
        except ValueError:
            continue
        if not 0 <= day.toordinal() - FIRST_DAY < DAYS:
            return None
        digits = len(str(day.month)), len(str(day.day))
        days = _days(*digits)
        moved = datetime.date.fromordinal(FIRST_DAY + days[permute(bisect_left(days, day.toordinal() - FIRST_DAY), len(days), key, "date%d%d" % digits)])
        fresh = {"y": moved.year, "m": moved.month, "d": moved.day}
        return mark.join(str(fresh[c]).zfill(len(old)) for c, old in zip(order, parts))
    return None


def _phone(match: re.Match, key: bytes) -> str | None:
    number = match["number"]
    while sum(c.isdigit() for c in number) > 13:  # the last group belongs to what follows
        number = number[: max(map(number.rfind, " .-"))] if re.search("[ .-]", number) else ""
    if sum(c.isdigit() for c in number) < 7:
        return None
    return match["country"] + permute_characters(number, key, "phone", ALPHABETS[:1]) + match["number"][len(number) :]


def _email(match: re.Match, key: bytes) -> str:
    name, _, domain = match[0].rpartition("@")
    host, _, top = domain.rpartition(".")
    return f"{permute_characters(name, key, 'name')}@{permute_characters(host, key, 'host')}.{top}"


def _secret(match: re.Match, key: bytes) -> str:
    value = match["value"]
    alphabets = HEX_ALPHABETS if re.fullmatch(r"[0-9a-fA-F]+", value) else ALPHABETS
    return match["name"] + permute_characters(value, key, "secret", alphabets)


# What is looked for, in this order; a later kind does not touch what an earlier
# one replaced. The text between a mark and the rest is tested first, as it is fast.
KINDS: tuple[tuple[str, re.Pattern, Callable[[re.Match, bytes], str | None]], ...] = (
    ("secret", re.compile(r"(?P<name>(?i:token|secret|password|passwd|api[_-]?key)\"?\s*[=:]\s*[\"']?)(?P<value>[\w+/=-]{16,})"), _secret),
    ("email", re.compile(r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", re.A), _email),
    ("address", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", re.A), _address),
    ("date", re.compile(r"(?<![\w./-])(?:(?P<y>\d{4})(?P<s>[-/.])(?P<m>\d\d?)(?P=s)(?P<d>\d\d?)|(?P<d2>\d\d?)(?P<s2>[-/.])(?P<m2>\d\d?)(?P=s2)(?P<y2>\d{4}))(?:(?=[Tt]\d\d)|(?![\w/-]|\.\d))", re.A), _date),
    ("card", re.compile(r"(?<![\w+.-])(?:\d{13,19}|\d{4}(?P<s>[ -])\d{4}(?P=s)\d{4}(?P=s)\d{4}|\d{4}(?P<s2>[ -])\d{6}(?P=s2)\d{4,5})(?![\w-]|\.\d)", re.A), _card),
    (  # numbers of country code 1 have ten digits, others vary
        "phone",
        re.compile(r"(?<![\w+])(?P<country>\+(?:1|[2-9]\d{0,2})[ .-]?)(?P<number>(?:(?<=\+1)|(?<=\+1[ .-]))\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\d)", re.A),
        _phone,
    ),
    (
        "national",
        re.compile(r"(?<![\w+.-])(?P<country>)(?P<number>\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}(?P<s>[.-])\d{3}(?P=s)\d{4})(?![\w-]|\.\d)", re.A),
        _phone,
    ),
)


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with all personal data replaced, and the number of replacements."""
    done: list[tuple[int, int, str]] = []
    for kind, pattern, replace in KINDS:
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        edges = [0, *(e for start, end, _ in sorted(done) for e in (start, end)), len(text)]
        for at, end in zip(edges[::2], edges[1::2]):
            while match := pattern.search(text, at, end):
                at = match.start() + 1  # what fails its check may hide a value that begins later
                if (new := replace(match, key)) is not None:
                    done.append((*match.span(), new))
                    at = match.end()
    parts, at = [], 0
    for start, end, new in sorted(done):
        parts += (text[at:start], new)
        at = end
    return "".join(parts) + text[at:], len(done)


def pseudonymised(text: Column, key: str) -> Column:
    """``struct<text string, replaced int>``: a text column with personal data
    replaced by keyed pseudonyms of the same format and length.

    Replaced are e-mail addresses, IP addresses, phone numbers (international, or of
    ten digits in the usual groups), card
    numbers with a right check digit (which the pseudonym has too), real calendar
    dates and values assigned to a name such as token or password. A value of a
    given format always gets the same pseudonym under one ``key``, so mentions stay
    linked across documents; whoever holds the key could undo it. Numbers that fail
    their check stay. Null text stays null, with no replacements.
    """
    secret = blake2b(key.encode("utf-8"), digest_size=32).digest()

    @arrow_udf("struct<text string, replaced int>")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [(None, 0) if (t := value.as_py()) is None else pseudonymise(t, secret) for value in texts]
            new, counts = zip(*rows) if rows else ((), ())
            yield pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(counts, pa.int32())], ["text", "replaced"])

    return replace.asNondeterministic()(text.cast("string"))  # computed once, also where both fields are read
