"""Words of many texts at once, as flat numpy arrays over their UTF-8 bytes.

Separators are single bytes below 0x80, which never occur inside a multi-byte
character, so cutting bytes cuts the same words as cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BYTES = np.arange(256)
#: Words end at a space or a control character from tab to carriage return.
SPACED = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES = _EXACT[LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.random.default_rng(21).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """``start`` and ``end``: byte positions of each word; ``first``: index of each text's first word, then the number of words."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` text bytes, or of one row where its text is longer."""
    for batch in batches:
        at = np.concatenate(([0], np.cumsum(np.diff(flat(batch.column(column))[1]))))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins, then the end. NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Maximal runs of bytes that ``kind`` marks, none of them across two texts."""
    inside = kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes_exact(data: np.ndarray, found: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hashes(data, found, _EXACT)


def hashes(data: np.ndarray, found: Words, codes: np.ndarray = _CODES) -> np.ndarray:
    """A 64-bit hash of each word, in which A-Z count as a-z."""
    if not len(found.start):
        return np.zeros(0, np.uint64)
    length = found.end - found.start
    powers = np.multiply.accumulate(np.full(int(length.max()), _BASE))
    begins = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(begins, length)
    values = codes[data[place + np.repeat(found.start, length)]]
    return mixed(np.add.reduceat(values * powers[place], begins))


def shingles(hashed: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the text of each. A text of fewer words, but not none, has one run of all."""
    n = np.diff(first)
    runs = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[text]
    out = np.repeat(np.minimum(n, width).astype(np.uint64), runs)
    for k in range(width):
        inside = at + k < first[text + 1]
        out[inside] += hashed[at[inside] + k] * _STEPS[k]
    return mixed(out), text
