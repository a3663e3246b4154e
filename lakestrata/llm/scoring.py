"""Scores texts by a bigram model whose pair counts live in a log-frequency Bloom filter.

The filter holds all word pairs of the training texts. A count of one has its own
level, higher ones are quantised to half powers of two, and a pair is entered once
for each level up to its own; reading a count means probing level after level until
one is missing. The counts of single words are kept exactly beside it. The
probability of a word mixes the count of the pair with the word's own frequency:

    P(w | v) = (c(v w) + WEIGHT * P(w)) / (c(v) + WEIGHT + false),  P(w) = (c(w) + 1) / (N + V + 1)

``false`` is the number of words that the filter is expected to name wrongly as
followers of v. There are so many probes that it stays far below ``WEIGHT``, and as
it is part of the sum, the probabilities of all words after v add up to one.

Words are cut at white space, A-Z count as a-z, and every text, also an empty or NULL one,
ends with an end token, which is also what stands before its first word.

Keys are 64-bit hashes. Their upper half deals them to segments, each of which one
task counts and turns into its part of the filter, after a single shuffle. The
filter grows with the corpus. It goes to the tasks in parts of ``FILTER_BYTES``;
each part is one pass over the texts, which keeps the counts found so far. Between
passes the texts are stored, so a task never holds more than one part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.components import stored
from lakestrata.llm.words import SPACED, flat, hashes, mixed, sliced, words
from lakestrata.session import scratch_dir

WEIGHT = 100.0
FILTER_BYTES = 224 << 20
#: Bits that a segment of the filter has, about, and bits that a byte of text adds to the filter.
SEGMENT, _BITS_A_BYTE = 1 << 20, 5
#: Probes of a pair's first level, up to a gigabyte of text and one more for each doubling, and of its higher levels.
FIRST_PROBES, HIGHER_PROBES = 20, 8
_END = np.uint64(0x5E0D5E0D5E0D5E0E)
_ONE, _HALF = np.uint64(1), np.uint64(32)
#: Bytes of a key that a segment needs to tell its keys apart.
_KEY_BYTES = 5
_KEY_MASK = np.uint64((1 << 8 * _KEY_BYTES) - 1)
#: Keys that a task counts before it hands them on.
_HELD = 4_000_000
#: Text scored at a time; probing takes some hundred bytes for each word.
_SCORED_BYTES = 1 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens and of the pair that each ends, and where each text's tokens begin. Keys of words are even, of pairs odd."""
    data, offsets = flat(texts)
    found = words(data, offsets, SPACED)
    first = found.first + np.arange(len(found.first))
    word = np.full(int(first[-1]), _END)
    inside = np.ones(len(word), bool)
    inside[first[1:] - 1] = False
    word[inside] = hashes(data, found) & ~_ONE
    before = np.roll(word, 1)
    before[first[:-1]] = _END
    return word, mixed(before * np.uint64(0xD6E8FEB86659FD93) + word) | _ONE, first


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each key. It never falls while keys rise."""
    return (((keys >> _HALF) * np.uint64(segments)) >> _HALF).astype(np.int64)


def _pack(keys: np.ndarray) -> np.ndarray:
    """What a segment keeps of each key, as rows of bytes."""
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, _KEY_BYTES)
    keys = np.zeros((len(rows), 8), np.uint8)
    keys[:, :_KEY_BYTES] = rows
    return keys.view(np.uint64).ravel()


def _level(n: np.ndarray) -> np.ndarray:
    """1 for a count of one, then two levels for each doubling."""
    return np.maximum(1, np.floor(2 * np.log2(n) + 1e-9)).astype(np.int64)


def _level_counts() -> np.ndarray:
    """The mean count of each level, where a count is the rarer, the higher it is."""
    counts = np.concatenate(([0.0], 2 ** ((np.arange(1, 256) + 0.48) / 2)))
    small = np.arange(1, 1 << 12)
    for level in range(1, 2 * 11):
        own = small[_level(small) == level]
        counts[level] = (1 / own).sum() / (1 / own**2.0).sum()
    return counts


_COUNTS = _level_counts()


class Probes:
    """Places of the bits of keys at one level, within segments of ``size`` bits."""

    def __init__(self, keys: np.ndarray, level: int, first_probes: int) -> None:
        self.at = mixed((keys & _KEY_MASK) + mixed(np.array([level], np.uint64)))
        self.step = (self.at >> _HALF) | _ONE
        self.number = first_probes if level == 1 else HIGHER_PROBES

    def next(self, size: np.ndarray | np.uint64) -> np.ndarray:
        self.at = self.at + self.step
        return ((self.at & np.uint64(0xFFFFFFFF)) * size) >> _HALF

    def keep(self, held: np.ndarray) -> None:
        self.at, self.step = self.at[held], self.step[held]


def _build(table: pa.Table, first_probes: int) -> pa.Table:
    """One segment: the bits of its pairs, and its words with their counts."""
    once, more = _unpack(table.column("once")), _unpack(table.column("more"))
    n = np.concatenate((np.ones(len(once), np.int64), np.frombuffer(b"".join(table.column("n").to_pylist()), np.int64)))
    keys = np.concatenate((once, more))
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    keys, n = keys[order][first], np.add.reduceat(n[order], first)
    word = keys & _ONE == 0
    pairs, level = keys[~word], _level(n[~word])
    entered = len(pairs) * first_probes + int((level - 1).sum()) * HIGHER_PROBES
    bits = np.zeros(max(64, int(entered / np.log(2))), bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        probes = Probes(pairs[level >= k], k, first_probes)
        for _ in range(probes.number):
            bits[probes.next(np.uint64(len(bits))).astype(np.int64)] = True
    return pa.table({
        "segment": table.column("segment")[:1],
        "size": [len(bits)],
        "bits": [np.packbits(bits, bitorder="little").tobytes()],
        "words": [keys[word].tobytes()],
        "counts": [n[word].tobytes()],
        "tokens": [int(n[word].sum())],
        "false_rate": [float(bits.mean() ** first_probes)],
    })


def _segments(training: DataFrame, segments: int, first_probes: int) -> DataFrame:
    """The filter's segments and exact word counts from all texts of ``training``. Empty segments have no row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each key occurs, summed up over many texts before it leaves the task."""
        held: list[np.ndarray] = []

        def total() -> pa.RecordBatch:
            keys = np.concatenate(held)
            held.clear()
            keys.sort()
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            n = np.diff(np.append(first, len(keys)))
            keys = keys[first]
            segment = _segment(keys, segments)
            starts = np.flatnonzero(np.diff(segment, prepend=-1))
            rows = []
            for a, b in zip(starts, np.append(starts[1:], len(keys)), strict=True):
                many = n[a:b] > 1
                rows.append((_pack(keys[a:b][~many]).tobytes(), _pack(keys[a:b][many]).tobytes(), n[a:b][many].astype(np.int64).tobytes()))
            once, more, counts = zip(*rows, strict=True)
            arrays = [pa.array(segment[starts]), *(pa.array(x, pa.binary()) for x in (once, more, counts))]
            return pa.RecordBatch.from_arrays(arrays, ["segment", "once", "more", "n"])

        for batch in sliced(batches):
            word, pair, _ = _tokens(batch.column("text"))
            held += [word, pair]
            if sum(map(len, held)) > _HELD:
                yield total()
        if held:
            yield total()

    counted = training.select("text").mapInArrow(count, "segment bigint, once binary, more binary, n binary").groupBy("segment")
    schema = "segment bigint, size bigint, bits binary, words binary, counts binary, tokens bigint, false_rate double"
    return stored(counted.applyInArrow(lambda table: _build(table, first_probes), schema))


class Part(NamedTuple):
    """Consecutive segments of the filter from ``begin`` on: their bits in a row, with the place and number of each one's; words and counts."""

    segments: int
    begin: int
    first_probes: int
    bits: np.ndarray
    start: np.ndarray
    size: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def _own(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys belong to this part, and the segments of these, counted from ``begin``."""
        row = _segment(keys, self.segments) - self.begin
        own = np.flatnonzero((row >= 0) & (row < len(self.size)))
        return own, row[own]

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each pair, 0 if it is not in this part."""
        level = np.zeros(len(keys), np.uint8)
        left, row = self._own(keys)
        start, size, k = self.start[row], self.size[row], 0
        while len(left):
            k += 1
            probes = Probes(keys[left], k, self.first_probes)
            for _ in range(probes.number):
                place = probes.next(size)
                held = self.bits[start + (place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
                if not held.all():
                    left, start, size = left[held], start[held], size[held]
                    probes.keep(held)
            level[left] = k
        return level

    def word_counts(self, keys: np.ndarray) -> np.ndarray:
        """How often each word occurs in training, 0 if it is not in this part."""
        found = np.zeros(len(keys), np.int64)
        own, row = self._own(keys)
        if len(self.words):
            key = row.astype(np.uint64) << np.uint64(8 * _KEY_BYTES) | keys[own] & _KEY_MASK
            at = np.minimum(np.searchsorted(self.words, key), len(self.words) - 1)
            found[own] = np.where(self.words[at] == key, self.counts[at], 0)
        return found


def _part(filters: DataFrame, segments: int, begin: int, end: int, first_probes: int) -> Part:
    """The segments from ``begin`` up to ``end``, which the caller keeps few enough, read one after the other into their places."""
    own = filters.where((F.col("segment") >= begin) & (F.col("segment") < end))
    sizes = own.select("segment", "size", F.octet_length("bits").alias("bits"), (F.octet_length("words") / 8).cast("bigint").alias("words")).toArrow()
    at = sizes.column("segment").to_numpy() - begin
    size, n_bytes, n_words = np.ones(end - begin, np.uint64), np.ones(end - begin, np.int64), np.zeros(end - begin, np.int64)
    size[at], n_bytes[at], n_words[at] = (sizes.column(c).to_numpy() for c in ("size", "bits", "words"))
    start, first_word = np.cumsum(n_bytes) - n_bytes, np.cumsum(n_words) - n_words
    part = Part(segments, begin, first_probes, np.zeros(int(n_bytes.sum()), np.uint8), start, size, *(np.zeros(int(n_words.sum()), t) for t in (np.uint64, np.int64)))
    for row in own.select("segment", "bits", "words", "counts").coalesce(16).toLocalIterator():
        k = row.segment - begin
        part.bits[start[k] : start[k] + n_bytes[k]] = np.frombuffer(row.bits, np.uint8)
        here = slice(first_word[k], first_word[k] + n_words[k])
        # Words are in order within their segment, so they are in order here too.
        part.words[here] = np.uint64(k << 8 * _KEY_BYTES) | np.frombuffer(row.words, np.uint64)
        part.counts[here] = np.frombuffer(row.counts, np.int64)
    return part


def _log_probabilities(own: np.ndarray, level: np.ndarray, first: np.ndarray, types: int, false: float) -> np.ndarray:
    """Base-10 logarithm of the probability of each token after the one before it.

    ``own`` has the tokens' counts, ``level`` the levels of the pairs they end;
    ``types`` is the number of all tokens and of distinct ones in training.
    """
    before = np.roll(own, 1)
    before[first[:-1]] = own[first[1:] - 1]
    both = np.minimum(_COUNTS[level], np.minimum(own, before))
    return np.log10((both + WEIGHT * (own + 1) / (types + 1)) / (before + WEIGHT + np.where(before > 0, false, 0)))


def _written(found: DataFrame) -> DataFrame:
    """``found`` from a compressed table in the session's shared folder; texts and counts take a fraction of a checkpoint."""
    folder = scratch_dir(found.sparkSession, "scored-texts")
    found.write.option("compression", "zstd").parquet(folder)
    return found.sparkSession.read.schema(found.schema).parquet(folder)


def score_texts(docs: DataFrame, training: DataFrame, filter_bytes: int = FILTER_BYTES, segment_bits: int = SEGMENT) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row of ``docs``.

    The scores are base-10 logarithms of the probability of the whole text:
    ``score`` by the model, ``base_score`` by the exact frequencies of single
    tokens in ``training``. ``n_known`` counts the tokens that occur there.
    """
    context = docs.sparkSession.sparkContext
    text_bytes = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = max(1, -(-text_bytes * _BITS_A_BYTE // segment_bits))
    first_probes = FIRST_PROBES + max(0, (text_bytes >> 30).bit_length())
    filters = _segments(training, segments, first_probes)
    size = filters.agg(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.octet_length("words") / 8), F.lit(0)).cast("bigint").alias("distinct"),
        F.coalesce(F.avg("false_rate"), F.lit(0.0)).alias("false_rate"),
        F.coalesce(F.sum(F.octet_length("bits") + 2 * F.octet_length("words")), F.lit(0)).alias("bytes"),
    ).first()
    types, false = size.tokens + size.distinct, size.distinct * size.false_rate
    zero = F.lit(0).cast("bigint")
    found = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", zero.alias("n_tokens"), zero.alias("n_known"),
        F.lit(0.0).alias("known"), F.lit(0.0).alias("score"), F.lit(b"").alias("counts"), F.lit(b"").alias("levels"),
    )
    schema = "doc_id bigint, text string, n_tokens bigint, n_known bigint, known double, score double, counts binary, levels binary"
    passes = min(segments, max(1, -(-size.bytes // filter_bytes)))
    for k in range(passes):
        bounds = (k * segments // passes, (k + 1) * segments // passes)
        part = context.broadcast(_part(filters, segments, *bounds, first_probes))

        def add(batches: Iterator[pa.RecordBatch], part=part, begun=k > 0, last=k == passes - 1) -> Iterator[pa.RecordBatch]:
            def before(column: str, kind: type) -> np.ndarray:
                return np.frombuffer(b"".join(batch.column(column).to_pylist()), kind)

            for batch in sliced(batches, size=_SCORED_BYTES):
                word, pair, first = _tokens(batch.column("text"))
                distinct, each = np.unique(word, return_inverse=True)
                own = part.value.word_counts(distinct)[each]
                # In the order of their keys, pairs are looked up segment by segment.
                distinct, each = np.unique(pair, return_inverse=True)
                level = part.value.levels(distinct)[each]
                n_known = batch.column("n_known").to_numpy() + np.add.reduceat((own > 0).astype(np.int64), first[:-1])
                known = batch.column("known").to_numpy() + np.add.reduceat(np.log10(own + 1.0), first[:-1])
                if begun:
                    own, level = own + before("counts", np.int64), level + before("levels", np.uint8)
                if last:
                    score = np.add.reduceat(_log_probabilities(own, level, first, types, false), first[:-1])
                    text, counts = pa.nulls(batch.num_rows, pa.string()), pa.nulls(batch.num_rows, pa.binary())
                    levels = counts
                else:
                    score, text = np.zeros(batch.num_rows), batch.column("text")
                    counts, levels = (pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)], pa.binary()) for x in (own, level))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text, *map(pa.array, (np.diff(first), n_known, known, score)), counts, levels], batch.schema.names)

        found = (_written(found) if k else found).mapInArrow(add, schema)
    base = F.col("known") - F.col("n_tokens") * F.lit(float(np.log10(types + 1)))
    return found.select("doc_id", "n_tokens", "n_known", F.lit(size.tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
