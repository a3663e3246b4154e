"""Groups spelling variants: words one letter apart, the rarer one led back to the more frequent.

The vocabulary is indexed by position: for each position and letter there is a
set of the words with that letter there, one bit a word. For a word looked up,
two sets are carried along its letters: the words equal so far, and those equal
but for one error. Each letter updates both with a few operations on 64 words at
a time; a missing or additional letter shifts the positions from there on.

Two words one error apart agree in their first or in their last half. So words
are indexed with others of the same length and the same half, and looked up there
for their own length, one less and one more. The vocabulary is spread over tasks
by these halves and never stands in one place. A half that very many words share
is cut into blocks that meet two by two, so no task holds more than two of them.

Words are runs of Latin letters up to U+00FF, with A-Z as a-z; each then takes
one byte in Latin-1, whose order is that of the code points.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.components import stored
from lakestrata.llm.words import sliced

SHORTEST, RAREST = 5, 3
_RUN = re.compile("[a-zÀ-ÿ]{%d,}" % SHORTEST)
#: Distinct words that a task counts before it hands them on.
_HELD = 300_000
#: Rows that one task indexes or looks up at a time, and words of a block of a very common half.
_TASK_ROWS, BLOCK_WORDS = 50_000, 20_000


def count_words(docs: DataFrame, drop_letter_one_in: int | None = None) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts, for words of ``SHORTEST`` letters or more.

    With ``drop_letter_one_in``, one in so many words of a document loses a letter, picked by the
    checksum of ``doc_id`` and the word: repeatable noise, to try out how well variants are found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in sliced(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                # Bytes are lower-cased in ASCII only.
                found = Counter(_RUN.findall((text or "").encode().lower().decode()))
                if drop_letter_one_in:
                    seed = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word in list(found):
                        h = crc32(word.encode(), seed)
                        if h % drop_letter_one_in == 0:
                            at, n = h % len(word), found.pop(word)
                            held[word[:at] + word[at + 1 :]] += n
                held.update(found)
            if len(held) > _HELD:
                yield pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
                held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint")
    return counts.where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.sum("n").alias("n"))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start[k]``, ``start[k] + 1``, … for each k, ``size[k]`` numbers of each."""
    return np.arange(int(size.sum())) + np.repeat(start - np.cumsum(size) + size, size)


class PositionIndex:
    """For each block of 64 words, position and letter: which of the words have that letter there, as bits."""

    def __init__(self, letters: np.ndarray, start: np.ndarray, size: np.ndarray, block: np.ndarray, bit: np.ndarray) -> None:
        self.width = int(size.max()) + 1
        place = _ranges(np.zeros_like(size), size)
        key = self._keys(np.repeat(block, size), place, letters[_ranges(start, size)])
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        self.keys = key[order][first]
        self.bits = np.bitwise_or.reduceat(np.repeat(np.uint64(1) << bit.astype(np.uint64), size)[order], first)

    def _keys(self, block: np.ndarray, place: np.ndarray, letter: np.ndarray) -> np.ndarray:
        return (block * self.width + place) << 8 | letter

    def having(self, block: np.ndarray, place: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The words of each block that have ``letter`` at ``place``."""
        key = self._keys(block, place, letter)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (place >= 0) & (place < self.width), self.bits[at], np.uint64(0))


def _one_error(index: PositionIndex, letters: np.ndarray, start: np.ndarray, size: np.ndarray, block: np.ndarray, shift: int, half: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The words of each block that are one error from the word looked up there.

    ``shift`` is how many letters longer the words looked up are: -1, 0 or 1.
    Words that also agree in the first ``half`` letters count where ``tail`` is False, the others where it is True.
    """
    order = np.argsort(-size, kind="stable")
    letters_from, size, block, half, tail = start[order], size[order], block[order], half[order], tail[order]
    equal = np.full(len(order), ~np.uint64(0))
    erred, head = np.zeros(len(order), np.uint64), np.zeros(len(order), np.uint64)
    for place in range(int(size[0]) if len(size) else 0):
        going = int(np.searchsorted(-size, -place, "left"))
        letter, own = letters[letters_from[:going] + place], block[:going]
        here = np.full(going, place)
        same = index.having(own, here, letter)
        before, wrong = equal[:going], erred[:going]
        if shift == 0:
            erred[:going] = (wrong & same) | (before & ~same)
        elif shift == 1:
            erred[:going] = (wrong & index.having(own, here - 1, letter)) | before
        else:
            erred[:going] = (wrong | before) & index.having(own, here + 1, letter)
        equal[:going] = before & same
        reached = half[:going] == place + 1
        head[:going][reached] = equal[:going][reached]
    if shift == -1:
        erred |= equal
    out = np.empty_like(erred)
    out[order] = erred & np.where(tail, ~head, head)
    return out


def _near(table: pa.Table) -> pa.Table:
    """For each row its near words among the indexed ones of its group: how many, and the most frequent."""
    table = table.combine_chunks()
    n = table.column("n").to_numpy()
    word = table.column("word").combine_chunks()
    data = "".join(word.to_pylist()).encode("latin-1")
    letters = np.frombuffer(data, np.uint8).astype(np.int64)
    size = pc.utf8_length(word).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(size) - size
    length, tail = table.column("length").to_numpy().astype(np.int64), table.column("tail").to_numpy(zero_copy_only=False)
    _, group = np.unique(np.stack((table.column("half").to_numpy(), table.column("cell").to_numpy())), axis=1, return_inverse=True)
    group = group.ravel()

    known = table.column("indexed").to_numpy(zero_copy_only=False)
    indexed = np.flatnonzero(known)
    indexed = indexed[np.argsort(group[indexed], kind="stable")]
    members = np.bincount(group[indexed], minlength=int(group.max()) + 1)
    blocks = -(-members // 64)
    first_block, first_member = np.cumsum(blocks) - blocks, np.cumsum(members) - members
    rank = np.arange(len(indexed)) - first_member[group[indexed]]
    block, bit = first_block[group[indexed]] + rank // 64, rank % 64
    lane = np.zeros((int(blocks.sum()), 64), np.int64)
    lane[block, bit] = indexed

    rows, words, asked = [], [], ~known & (members[group] > 0)
    index = PositionIndex(letters, start[indexed], size[indexed], block, bit) if len(indexed) else None
    for shift in (-1, 0, 1):
        own = np.flatnonzero(asked & (size - length == shift))
        if index is None or not len(own):
            continue
        row = np.repeat(own, blocks[group[own]])
        at = _ranges(first_block[group[own]], blocks[group[own]])
        found = _one_error(index, letters, start[row], size[row], at, shift, (length[row] - 1) // 2, tail[row])
        hit = np.flatnonzero(found)
        pair, bits = np.nonzero(np.unpackbits(found[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        rows.append(row[hit][pair])
        words.append(lane[at[hit][pair], bits])
    row, other = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, words))
    alphabetic = np.empty(len(word), np.int64)
    alphabetic[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
    order = np.lexsort((alphabetic[other], -n[other], row))
    row, other = row[order], other[order]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    return pa.table({
        "word": word.take(pa.array(row[first])),
        "n_near": np.diff(np.append(first, len(row))),
        "form": word.take(pa.array(other[first])),
        "form_n": n[other[first]],
    })


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each word with words one letter apart: ``n_near``, how many, and ``form`` and ``form_n``, the most frequent.

    ``words`` has distinct ``word``, of ``SHORTEST`` letters or more, and ``n``. Ties go to the least word.
    """
    size = F.char_length("word")

    def half(length: F.Column, tail: bool, indexed: bool) -> F.Column:
        # The other word may have length - 1 letters, so both halves together have that many.
        text = F.right("word", F.ceil((length - 1) / 2).cast("int")) if tail else F.left("word", F.floor((length - 1) / 2).cast("int"))
        key = F.xxhash64(length, F.lit(tail), text)
        return F.struct(length.alias("length"), F.lit(tail).alias("tail"), F.lit(indexed).alias("indexed"), key.alias("half"))

    sides = (False, True)
    halves = [half(size, tail, True) for tail in sides] + [half(size + k, tail, False) for k in (-1, 0, 1) for tail in sides]
    rows = words.select("word", "n", F.inline(F.array(*halves)))
    common = rows.groupBy("half").agg((F.floor(F.count("*") / block_words) + 1).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("word"), blocks)
    # Words looked up stay in their row of cells, indexed ones in their column, so each pair meets in one cell.
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.when(F.col("indexed"), other * blocks + own).otherwise(own * blocks + other))
    dealt = rows.join(common, "half", "left").select("word", "n", "length", "tail", "indexed", "half", F.explode(cells).alias("cell"))
    buckets = max(1, -(-len(halves) * words.count() // _TASK_ROWS))
    bucket = F.pmod(F.xxhash64("half", "cell"), F.lit(buckets))
    found = dealt.groupBy(bucket.alias("bucket")).applyInArrow(_near, "word string, n_near bigint, form string, form_n bigint")
    best = F.min_by(F.struct("form", "form_n"), F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", "best.form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that following ``form`` leads to. Each round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(words: DataFrame, rarest: int = RAREST, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each word with ``n_near``, its number of words one letter apart, ``form`` and ``root``.

    ``words`` is what ``count_words`` gives; words with fewer than ``rarest`` occurrences are left out.
    The ``form`` of a word is the most frequent word one letter apart if that is at least twice as
    frequent, else NULL; ``root`` is where following the forms ends, the word itself if it has none.
    """
    words = stored(words.where(F.col("n") >= rarest).select("word", "n"))
    near = near_words(words, block_words)
    found = words.join(near, "word", "left").withColumn("led", F.coalesce(F.col("form_n") >= 2 * F.col("n"), F.lit(False)))
    found = stored(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), *(F.when(F.col("led"), F.col(c)).alias(c) for c in ("form", "form_n")))
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
