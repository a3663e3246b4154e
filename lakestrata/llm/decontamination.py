"""Finds and removes passages of test items in training documents.

The items are indexed as a generalised suffix automaton over their words. A
document's words stream through it; wherever the longest match reaches the
window width, or covers a whole shorter item, those words are hit. Words and word
pairs that no item has cannot lie inside a match of two or more words, so the
automaton only sees the stretches between them.

A NULL or empty text has no words and is never hit. Items without words match
nothing; items that share an id count as one. Items with a NULL id mark words
but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.components import stored
from lakestrata.llm.words import ALPHANUMERIC, Words, flat, hashes, mixed, sliced, words

WINDOW = 10
#: Characters of test items that one automaton holds, in about 200 MB of memory; more items take further passes.
BLOCK_CHARS = 2_000_000


class SuffixAutomaton:
    """All runs of symbols inside the added sequences, with the sequences that hold each run of ``width``."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.held: dict[tuple[int, int], frozenset[str | None]] = {}

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, symbol: int) -> int:
        """The state of the longest run of ``p`` followed by ``symbol``, on its own."""
        q = self.next[p][symbol]
        if self.length[q] == self.length[p] + 1:
            return q
        own = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = own
        while p >= 0 and self.next[p].get(symbol) == q:
            self.next[p][symbol] = own
            p = self.link[p]
        return own

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
                continue
            new, p = self._state(self.length[last] + 1, {}, 0), last
            while p >= 0 and symbol not in self.next[p]:
                self.next[p][symbol] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, symbol)
            last = new

    def name(self, sequence: list[int], item: str | None) -> None:
        """Notes which windows ``item`` has; call it after all sequences are added."""
        width, own = min(self.width, len(sequence)), frozenset([item])
        for _, state, length in self.stream(sequence):
            if length >= width:
                window = self._cut(state, width), width
                self.held[window] = self.held[window] | own if window in self.held else own

    def _cut(self, state: int, width: int) -> int:
        while self.length[self.link[state]] >= width:
            state = self.link[state]
        return state

    def stream(self, sequence: list[int]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest match that ends there."""
        state = length = 0
        for at, symbol in enumerate(sequence):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            yield at, state, length

    def windows(self, sequence: list[int], widths: list[int]) -> Iterator[tuple[int, int, frozenset[str | None]]]:
        """Start, end and items of each window in ``sequence``."""
        for at, state, length in self.stream(sequence):
            for width in widths:
                if width > length:
                    break
                if items := self.held.get((self._cut(state, width), width)):
                    yield at + 1 - width, at + 1, items


class Matcher:
    """Test items, ready to be looked up in batches of documents."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int = WINDOW) -> None:
        data, offsets = flat(pa.array([text for _, text in items], pa.string()))
        found = words(data, offsets, ALPHANUMERIC)
        hashed = hashes(data, found)
        self.known, symbols = np.unique(hashed, return_inverse=True)
        inside = np.ones(len(hashed), bool)
        inside[found.first[:-1][np.diff(found.first) > 0]] = False
        joined = np.flatnonzero(inside)
        self.pairs = np.unique(_pair(symbols[joined - 1], symbols[joined]))
        sequences = [symbols[a:b].tolist() for a, b in zip(found.first, found.first[1:], strict=False)]
        self.automaton = SuffixAutomaton(width)
        for sequence in sequences:
            self.automaton.add(sequence)
        for (item, _), sequence in zip(items, sequences, strict=True):
            if sequence:
                self.automaton.name(sequence, item)
        self.widths = sorted({width for _, width in self.automaton.held})

    def spans(self, data: np.ndarray, found: Words) -> list[tuple[int, int, frozenset[str | None]]]:
        """Hit windows as index ranges of words, over all texts of a batch."""
        if not self.widths or not len(found.start):
            return []
        hashed = hashes(data, found)
        symbol = np.minimum(np.searchsorted(self.known, hashed), len(self.known) - 1)
        known = self.known[symbol] == hashed
        tied = np.zeros(len(hashed) + 1, bool)
        tied[1:-1] = known[1:] & known[:-1]
        tied[found.first] = False
        at = np.flatnonzero(tied)
        tied[at] = np.isin(_pair(symbol[at - 1], symbol[at]), self.pairs)
        begin = np.flatnonzero(known & ~tied[:-1])
        end = np.flatnonzero(known & ~tied[1:]) + 1
        long = end - begin >= self.widths[0]
        return [
            (int(a) + x, int(a) + y, items)
            for a, b in zip(begin[long], end[long], strict=True)
            for x, y, items in self.automaton.windows(symbol[a:b].tolist(), self.widths)
        ]


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """Distinct items in lists of about ``block_chars`` characters, each small enough for every task."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // block_chars + 1
    for k in range(count):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()]


def _marked(docs: DataFrame, items: DataFrame, width: int, block_chars: int) -> DataFrame:
    """``docs`` with ``n_words``, ``hits``, the places of the hit words, and ``items``, the sorted ids of the items found.

    Where the items fill several blocks, the rows are stored between passes, so
    that a task holds one automaton at a time.
    """
    names = docs.columns
    none = {"n_words": F.lit(0).cast("bigint"), "hits": F.array().cast("array<int>"), "items": F.array().cast("array<string>")}
    found = docs.withColumns(none)
    columns = found.columns
    for k, block in enumerate(_item_blocks(items, block_chars)):
        matcher = docs.sparkSession.sparkContext.broadcast(Matcher(block, width))

        def mark(batches: Iterator[pa.RecordBatch], matcher=matcher) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches):
                data, offsets = flat(batch.column("text"))
                inside = words(data, offsets, ALPHANUMERIC)
                hits = {row: set(x) for row, x in enumerate(batch.column("hits").to_pylist()) if x}
                ids = {row: set(x) for row, x in enumerate(batch.column("items").to_pylist()) if x}
                for a, b, held in matcher.value.spans(data, inside):
                    row = int(np.searchsorted(inside.first, a, "right")) - 1
                    hits.setdefault(row, set()).update(range(a - int(inside.first[row]), b - int(inside.first[row])))
                    ids.setdefault(row, set()).update(held - {None})
                rows = range(batch.num_rows)
                fresh = [
                    pa.array(np.diff(inside.first), pa.int64()),
                    pa.array([sorted(hits.get(r, ())) for r in rows], pa.list_(pa.int32())),
                    pa.array([sorted(ids.get(r, ())) for r in rows], pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), *fresh], columns)

        found = (stored(found) if k else found).mapInArrow(mark, found.schema)
    return found


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and the sorted ids of the ``items`` found, for each row of ``docs``.

    ``items`` has ``item_id`` and ``text``. Beyond ``block_chars`` of item text,
    the documents pass once for each block of items.
    """
    found = _marked(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), items, width, block_chars)
    return found.select("doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), "items")


def remove_overlap(docs: DataFrame, items: DataFrame, max_coverage: float = 0.5, width: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without the passages of test items.

    Each run of hit words is cut out of ``text``, from its first word to the
    beginning of what follows. A document of which more than ``max_coverage``
    of the words are hit is dropped. All other rows and columns stay as they are.
    """
    plain = docs.toDF(*(name if name == "text" else f"column_{k}" for k, name in enumerate(docs.columns)))
    names = plain.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hits = {row: x for row, x in enumerate(batch.column("hits").to_pylist()) if x}
            size = batch.column("n_words").to_numpy()
            batch = batch.select(names)
            if hits:
                data, offsets = flat(batch.column("text"))
                inside = words(data, offsets, ALPHANUMERIC)
                texts, keep = batch.column("text").to_pylist(), np.ones(batch.num_rows, bool)
                for row, places in hits.items():
                    keep[row] = len(places) <= max_coverage * size[row]
                    texts[row] = _without(data, offsets, inside, places, row)
                at = batch.schema.get_field_index("text")
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).filter(pa.array(keep))
            yield batch

    return _marked(plain, items, width, block_chars).mapInArrow(cut, plain.schema).toDF(*docs.columns)


def _without(data: np.ndarray, offsets: np.ndarray, inside: Words, places: list[int], row: int) -> str:
    """The text of ``row`` without the words at ``places`` and what stands between and after them."""
    first, last = inside.first[row], inside.first[row + 1]
    begins = np.append(inside.start[first:last], offsets[row + 1])
    hit = np.zeros(last - first, bool)
    hit[places] = True
    kept = [data[offsets[row] : begins[0]], *(data[a:b] for a, b, out in zip(begins, begins[1:], hit, strict=False) if not out)]
    return np.concatenate(kept).tobytes().decode()
