"""Counts byte-level BPE tokens with a finite-state transducer, without building the tokens.

What the bytes of a word read so far can still become depends on a bounded part
of its end. A state holds, for each place from which a token may still be under
way, how far it has come in the vocabulary's trie, which token ends before it,
and how many tokens fewer there are up to it. Each transition adds the number of
tokens that the next byte adds. States are worked out when a text first needs
them. Long words are cut into chunks whose state maps are composed.

It reads a ``tokenizers`` file with a byte-level BPE model and the split rule
that goes with it. Added tokens inside a text count as one, as by the library's
default. A NULL or empty text has no tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Hashable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.lanes import Lanes
from lakestrata.llm.words import Words, flat, hashes_exact, sliced

_LETTER, _NUMBER, _OTHER, _SPACE, _BLANK = range(5)
#: Text counted at a time; each step of the automaton costs the same for many words as for few.
_COUNTED_BYTES = 4 << 20
#: Endings that a word split keeps with their apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_BLANKS = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _classes() -> np.ndarray:
    """The class of each code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    table[_BLANKS], table[0x20] = _BLANK, _SPACE
    return table


class Bpe:
    """Merges and vocabulary of a tokenizer file, as bytes."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True) or spec["normalizer"]:
            raise ValueError("only byte-level BPE without normalisation is supported")
        # Printable characters of Latin-1 stand for themselves, the other bytes for those from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {tuple(bytes(byte[c] for c in side) for side in pair): k for k, pair in enumerate(pairs)}
        self.added = [t["content"].encode() for t in spec["added_tokens"]]

    def split(self, word: bytes) -> list[bytes]:
        """The tokens of ``word``, by merging the pair of the lowest rank until there is none."""
        parts = [bytes([b]) for b in word]
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), k) for k, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class Transducer:
    """Counts the tokens of many words at once."""

    def __init__(self, bpe: Bpe) -> None:
        self.bpe = bpe
        self.child: list[dict[int, int]] = [{}]
        self.token: dict[int, bytes] = {}
        for token in [bytes([b]) for b in range(256)] + [a + b for a, b in bpe.rank]:
            if bpe.split(token) != [token]:
                continue
            node = 0
            for byte in token:
                if byte not in self.child[node]:
                    self.child[node][byte] = len(self.child)
                    self.child.append({})
                node = self.child[node][byte]
            self.token[node] = token
        self.meets: dict[tuple[bytes, bytes], bool] = {}
        self.lanes = Lanes(((0, b"", 0),), self._step)

    def _meet(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay as they are side by side."""
        if not left:
            return True
        if (left, right) not in self.meets:
            if len(self.meets) > 1_000_000:
                self.meets.clear()
            self.meets[left, right] = self.bpe.split(left + right) == [left, right]
        return self.meets[left, right]

    def _step(self, state: tuple[tuple[int, bytes, int], ...], byte: int) -> tuple[Hashable, int]:
        moved = [(to, before, count) for node, before, count in state if (to := self.child[node].get(byte)) is not None]
        last, total = next((self.token[node], count + 1) for node, before, count in moved if node in self.token and self._meet(before, self.token[node]))
        open_ = [(node, before, count - total) for node, before, count in moved if self.child[node]]
        return (*open_, (0, last, 0)), total

    def count(self, data: np.ndarray, found: Words) -> np.ndarray:
        """The number of tokens of each word; each distinct one is counted once."""
        _, one, each = np.unique(hashes_exact(data, found), return_index=True, return_inverse=True)
        return self.lanes.run(data, found.start[one], found.end[one])[1][each]


def split_words(data: np.ndarray, offsets: np.ndarray, added: list[bytes]) -> tuple[Words, np.ndarray]:
    """Where the split rule cuts the texts, and which of the words are ``added`` tokens."""
    text = data.tobytes()
    special = [m.span() for m in re.finditer(b"|".join(map(re.escape, added)), text)] if added else []
    inner = np.searchsorted(offsets, [a for a, _ in special], "right") == np.searchsorted(offsets, [b for _, b in special], "left")
    special = np.array(special, np.int64).reshape(-1, 2)[inner]
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    kind = _classes()[code]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = edge[special.ravel()] = True
    first = edge[lead]
    last = np.append(first[1:], True)
    blank = kind >= _SPACE
    before, after = np.roll(kind, 1), np.roll(blank, -1)
    start = np.where(blank, ~np.roll(blank, 1) | (~after & ~last), (before != kind) & (before != _SPACE)) | first
    quote = np.flatnonzero((code == 0x27) & (first | ((before != _OTHER) & (before != _SPACE))))
    for ending in _ENDINGS:
        at = quote[quote + len(ending) < len(code)]
        for k, c in enumerate(ending, 1):
            at = at[(code[at + k] == ord(c)) & ~first[at + k]]
        for k in range(1, len(ending) + 1):
            start[at + k] = False
        after_it = at + len(ending) + 1
        start[after_it[after_it < len(code)]] = True
    begin = lead[start]
    inside = np.searchsorted(special[:, 0], begin, "left") - 1
    hidden = (inside >= 0) & (begin < special[np.maximum(inside, 0), 1]) if len(special) else np.zeros(len(begin), bool)
    begin = begin[~hidden]
    return Words(begin, np.append(begin[1:], len(data)), np.searchsorted(begin, offsets)), np.isin(begin, special[:, 0])


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of ``text``; a column of this name is replaced."""
    docs = docs.drop("n_tokens")
    bpe = docs.sparkSession.sparkContext.broadcast(Bpe(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(bpe.value)
        for batch in sliced(batches, size=_COUNTED_BYTES):
            data, offsets = flat(batch.column("text"))
            total = np.zeros(batch.num_rows, np.int64)
            if len(data):
                found, added = split_words(data, offsets, bpe.value.added)
                size = np.where(added, 1, transducer.count(data, found))
                total = np.diff(np.concatenate(([0], np.cumsum(size)))[found.first])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, docs.withColumn("n_tokens", F.lit(0).cast("bigint")).schema)
