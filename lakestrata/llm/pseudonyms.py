"""Replaces personal numbers, dates and addresses by others of the same format.

A keyed Feistel network permutes all values of a format, so a value gets the
same pseudonym in every document, two values never share one, and whoever has
the key can undo it. What is replaced:

* payment card numbers of 13 to 19 digits whose check digit is right; so is that of the pseudonym.
  Other digits may stand beside them, such as an expiry date. Where these and the pseudonym would
  read as another card, the next pseudonym is taken, so that it can still be undone,
* phone numbers in international or North American notation, except the country code,
* IPv4 addresses,
* dates from 1900 to 2099, written 2024-05-31, 31/05/2024, 31.05.2024 or, if only that is a date, 05/31/2024,
* US social security numbers,
* e-mail addresses: Latin letters and digits before the ``@``,
* keys and tokens: hexadecimal values assigned to a name such as ``token``.

Numbers that fail their format's rules stay as they are, and so do NULL and empty texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.words import sliced

ROUNDS = 8
_MAIL = re.compile(r"(?<![\w.+-])([\w.+-]++)@((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})")
_DATE = r"(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?=T\d\d|(?![\w/-]))"
_IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
_SSN = r"\d{3}-\d\d-\d{4}(?![\w-])"
_LOCAL = r"\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w)"
_NUMBER = re.compile(
    r"(?=[\d+(])(?:"
    rf"(?<![\w/.-])(?P<date>{_DATE})"
    rf"|(?<![\w.])(?P<ip>{_IP})"
    rf"|(?<![\w-])(?P<ssn>{_SSN})"
    r"|(?<!\w)(?P<phone>(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}"
    r"|\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,3}[ .-]\d{2,3}(?:[ .-]\d\d){2,4}"
    rf"|\(\d{{3}}\) ?\d{{3}}[ .-]\d{{4}})(?!\w)|{_LOCAL})"
    rf"|(?<!\w)(?P<card>\d(?:(?:[ -](?!{_DATE}|{_IP}|{_SSN}|{_LOCAL}))?\d){{12,}})(?!\w)"
    r")"
)
#: How the digits of cards are usually grouped.
_GROUPED = {(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4)}
_SECRET = re.compile(r"(?i)\b(token|secret|password|passwd|api[_-]?key|access[_-]?key)(\W{1,5})([0-9a-f]{16,})(?![0-9a-z])")
_DATES = {"-": "%Y-%m-%d", "/": "%d/%m/%Y", ".": "%d.%m.%Y"}
_FIRST, _DAYS = date(1900, 1, 1), 73049
_ALPHABETS = {c: alphabet for alphabet in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for c in alphabet}


def check_digit(digits: str) -> int:
    """The digit that makes ``digits`` followed by it pass the Luhn check."""
    total = sum(int(c) if k % 2 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits)))
    return -total % 10


def _is_card(digits: str) -> bool:
    return check_digit(digits[:-1]) == int(digits[-1]) and len(set(digits)) > 1


def _next_card(groups: list[str], at: int) -> tuple[int, int] | None:
    """The first card among groups of digits from ``at`` on; one in the usual grouping goes before others that it overlaps."""
    other = None
    while at < (other[1] if other else len(groups)):
        end, size = at, 0
        while end < len(groups) and size + len(groups[end]) <= 19:
            size += len(groups[end])
            end += 1
        while size >= 13:
            if _is_card("".join(groups[at:end])):
                if end == at + 1 or tuple(map(len, groups[at:end])) in _GROUPED:
                    return at, end
                other = other or (at, end)
            end -= 1
            size -= len(groups[end])
        at += 1
    return other


class Permutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes) -> None:
        self.key = blake2b(key).digest()

    def _round(self, half: int, k: int, size: int, kind: str) -> int:
        return int.from_bytes(blake2b(f"{kind} {size} {k} {half}".encode(), key=self.key).digest())

    def apply(self, value: int, size: int, kind: str, undo: bool = False) -> int:
        """Walks on until the result is below ``size`` again, which keeps it a permutation."""
        bits = max(1, -(-(size - 1).bit_length() // 2))
        mask = (1 << bits) - 1
        while True:
            left, right = value >> bits, value & mask
            for k in reversed(range(ROUNDS)) if undo else range(ROUNDS):
                if undo:
                    left, right = right ^ (self._round(left, k, size, kind) & mask), left
                else:
                    left, right = right, left ^ (self._round(right, k, size, kind) & mask)
            value = left << bits | right
            if value < size:
                return value


class Pseudonyms:
    """Pseudonyms of single values and of all values in a text; ``undo`` gives the values back."""

    def __init__(self, key: bytes, undo: bool = False) -> None:
        self.permutation, self.undo = Permutation(key), undo
        self.of: Callable[[str, str], str] = lru_cache(100_000)(self._of)

    def _number(self, value: int, size: int, kind: str) -> int:
        return self.permutation.apply(value, size, kind, self.undo)

    def characters(self, value: str, kind: str, alphabets: dict[str, str] = _ALPHABETS) -> str:
        """Digits become digits and Latin letters become letters of the same case; all else stays and counts as part of the format."""
        number, size = 0, 1
        for c in value:
            if c in alphabets:
                number, size = number * len(alphabets[c]) + alphabets[c].index(c), size * len(alphabets[c])
        form = "".join(alphabets[c][0] if c in alphabets else c for c in value)
        number, out = self._number(number, size, f"{kind} {form}"), []
        for c in reversed(value):
            if c in alphabets:
                number, k = divmod(number, len(alphabets[c]))
                c = alphabets[c][k]
            out.append(c)
        return "".join(reversed(out))

    def _month_first(self, value: str) -> str:
        """Stays among the days after the 12th, which cannot be read with the day first."""
        try:
            day = datetime.strptime(value, "%m/%d/%Y").date()
        except ValueError:
            return value
        if not 0 <= (day - _FIRST).days < _DAYS:
            return value
        while True:
            day = _FIRST + timedelta(self._number((day - _FIRST).days, _DAYS, "date"))
            if day.day > 12:
                return day.strftime("%m/%d/%Y")

    def _cards(self, value: str) -> tuple[str, int]:
        """Digits in groups with pseudonyms for the cards among them, and how many changed."""
        parts, at, changed = re.split("([ -])", value), 0, 0
        while card := _next_card(parts[::2], at):
            own = slice(2 * card[0], 2 * card[1] - 1)
            before = parts[own]
            while True:
                parts[own] = re.split("([ -])", self.of("card", "".join(parts[own])))
                if _next_card(parts[::2], at) == card:
                    break
            at, changed = card[1], changed + (parts[own] != before)
        return "".join(parts), changed

    def _of(self, kind: str, value: str) -> str:
        if kind == "date":
            form = _DATES[next(c for c in value if not c.isdigit())]
            try:
                day = (datetime.strptime(value, form).date() - _FIRST).days
            except ValueError:
                return self._month_first(value) if "/" in value else value
            return (_FIRST + timedelta(self._number(day, _DAYS, "date"))).strftime(form) if 0 <= day < _DAYS else value
        if kind == "ip":
            parts = [int(x) for x in value.split(".")]
            if max(parts) > 255 or value != ".".join(map(str, parts)):
                return value
            return ".".join(map(str, self._number(int.from_bytes(parts), 1 << 32, "ip").to_bytes(4)))
        if kind == "card":
            digits = re.sub(r"\D", "", value)
            body = self.characters(digits[:-1], "card")
            fresh = iter(body + str(check_digit(body)))
            return re.sub(r"\d", lambda _: next(fresh), value)
        if kind == "ssn":
            return value if value[:3] in ("000", "666") or value[0] == "9" or value[4:6] == "00" or value[7:] == "0000" else self.characters(value, kind)
        if kind == "phone":
            code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", value)[0]
            return code + self.characters(value[len(code) :], f"phone {code}")
        return self.characters(value, kind)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values changed."""
        changed = 0

        def swap(kind: str, value: str) -> str:
            nonlocal changed
            new, n = self._cards(value) if kind == "card" else (new := self.of(kind, value), new != value)
            changed += n
            return new

        if "@" in text:
            text = _MAIL.sub(lambda m: f"{swap('mail', m[1])}@{m[2]}", text)
        text = _NUMBER.sub(lambda m: swap(m.lastgroup, m[0]), text)
        hexadecimal = {"0": "0123456789abcdef", "A": "0123456789ABCDEF"}
        for m in reversed(list(_SECRET.finditer(text))):
            digits = hexadecimal["A" if m[3].isupper() else "0"]
            new = self.characters(m[3], "secret", dict.fromkeys(digits, digits))
            text, changed = text[: m.start(3)] + new + text[m.end(3) :], changed + 1
        return text, changed


def pseudonymise(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``replaced``, their number in each row; a column of this name is replaced."""
    docs = docs.drop("replaced")

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key, undo)
        for batch in sliced(batches):
            found = [(None, 0) if text is None else names.replace(text) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, batch.schema.field(at), pa.array([text for text, _ in found], batch.schema.field(at).type))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([n for _, n in found], pa.int32())], [*batch.schema.names, "replaced"])

    return docs.mapInArrow(change, docs.withColumn("replaced", F.lit(0)).schema)
