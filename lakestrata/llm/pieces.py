"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The symbols of all new words of a batch lie in one flat array. Each round finds
the best pair of every word, merges it there from the left, closes the gaps and
sets finished words aside, until no pair is left. Words recur, so each task
keeps the ids of those it has seen.

The model is BPE without text normalisation, as in models trained with the
``identity`` rule, a space put before the text, and extra spaces kept. A NULL or
empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from lakestrata.llm.words import sliced

SPACE = "▁"
#: Spaces, then what follows them up to the next one: no piece reaches beyond.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_PROBE = "  Two  words, été 中\U0001f44d 123\n\tthe end "
#: Words whose ids a task remembers.
REMEMBERED = 200_000
_NONE = np.iinfo(np.int32).max


class PieceModel:
    """Vocabulary and merges of a model file."""

    def __init__(self, model_file: str) -> None:
        library = SentencePieceProcessor(model_file=model_file)
        size = library.vocab_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        byte = {int(pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces that continue after a space are not supported")
        self.unknown = [library.unk_id()]
        self.bytes_of = [pieces[i].replace(SPACE, " ").encode() for i in range(size)]
        for i in range(size):
            if library.is_control(i):
                self.bytes_of[i] = b""
            elif library.is_unknown(i):
                self.bytes_of[i] = " ⁇ ".encode()
        for value, i in byte.items():
            self.bytes_of[i] = bytes([value])
        self.byte_ids = byte
        self.symbol = {pieces[i]: i for i in plain}
        order = {score: k for k, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        self.rank = np.full(size, _NONE, np.int32)
        self.rank[plain] = [order[library.get_score(i)] for i in plain]
        pairs = sorted(
            (self.symbol[piece[:k]] << 32 | self.symbol[piece[k:]], i)
            for piece, i in self.symbol.items()
            for k in range(1, len(piece))
            if piece[:k] in self.symbol and piece[k:] in self.symbol
        )
        self.keys, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        best = np.full(size, _NONE, np.int32)
        for side in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            np.minimum.at(best, side, self.rank[self.merged])
        #: Merging one pair can make a better one: the rest of the word has to wait.
        self.waits = best <= self.rank
        if self.encode(_PROBE) != library.encode(_PROBE):
            raise ValueError("only BPE models without text normalisation are supported")

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair merges into, and its rank."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        into = self.merged[at]
        return into, np.where((self.keys[at] == key) & (left >= 0), self.rank[into], _NONE)

    def encode_words(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has. Spaces are written as ``SPACE``."""
        extra: list[list[int]] = []
        symbol = dict(self.symbol)
        text = "".join(found)
        for char in set(text) - symbol.keys():
            extra.append([self.byte_ids[b] for b in char.encode()] if self.byte_ids else self.unknown)
            symbol[char] = -len(extra)
        now = np.array([symbol[char] for char in text], np.int64)
        word = np.repeat(np.arange(len(found)), [len(w) for w in found])
        into, rank = self._pairs(now[:-1], now[1:]) if len(now) > 1 else (np.zeros(0, np.int64), np.zeros(0, np.int32))
        into, rank = np.append(into, 0), np.append(rank, _NONE)
        rank[:-1][word[1:] != word[:-1]] = _NONE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(now):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            length = np.diff(np.append(first, len(now)))
            low = np.minimum.reduceat(rank, first)
            open_ = np.repeat(low < _NONE, length)
            if not open_.all():
                done.append((word[~open_], now[~open_]))
                now, word, into, rank = now[open_], word[open_], into[open_], rank[open_]
                low, length = low[low < _NONE], length[low < _NONE]
                if not len(now):
                    break
            at = np.flatnonzero(rank == np.repeat(low, length))
            fresh = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
            at = at[fresh | ~self.waits[into[at]]]
            run = np.concatenate(([True], at[1:] != at[:-1] + 1))
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            now[at] = into[at]
            keep = np.ones(len(now), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            now, word, into, rank = now[keep], word[keep], into[keep], rank[keep]
            beside = np.zeros(len(now) + 1, bool)
            beside[at] = beside[at - 1] = True
            touched = np.flatnonzero(beside[:-1])
            last = touched == len(now) - 1
            right = np.where(last, 0, touched + 1)
            into[touched], rank[touched] = self._pairs(now[touched], now[right])
            rank[touched[last | (word[touched] != word[right])]] = _NONE
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(found), np.int64)
        word, now = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        word, now = word[order], now[order]
        if extra:
            size = np.array([1, *(len(x) for x in reversed(extra))])[np.where(now < 0, now + len(extra) + 1, 0)]
            out = np.repeat(now, size)
            out[out < 0] = np.array([i for s in now[now < 0] for i in extra[-s - 1]])
            word, now = np.repeat(word, size), out
        return now.astype(np.int32), np.bincount(word, minlength=len(found))

    def encode(self, text: str) -> list[int]:
        return self.encode_words(split(text))[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that make no character become U+FFFD each."""
        text = _text(b"".join(map(self.bytes_of.__getitem__, ids)))
        return text if ids and ids[0] == self.byte_ids.get(0x20) else text.removeprefix(" ")


def _text(data: bytes) -> str:
    parts = []
    while True:
        try:
            return "".join([*parts, data.decode()])
        except UnicodeDecodeError as e:
            parts += [data[: e.start].decode(), "�"]
            data = data[e.start + 1 :]


def split(text: str) -> list[str]:
    return _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


class _Memory:
    """Ids and decoded texts of the words that a task has met."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.texts: list[str] = []

    def learn(self, found: list[str]) -> None:
        new = list(set(found) - self.place.keys())
        if len(self.place) + len(new) > REMEMBERED:
            self.forget()
            new = list(set(found))
        if not new:
            return
        ids, size = self.model.encode_words(new)
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
        self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(size) - size))
        self.ids, self.size = np.concatenate((self.ids, ids)), np.concatenate((self.size, size))
        pieces, at = list(map(self.model.bytes_of.__getitem__, ids.tolist())), 0
        for n in size.tolist():
            self.texts.append(_text(b"".join(pieces[at : at + n])))
            at += n

    def look_up(self, found: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The ids of all words in a row, how many each has, and the text of each."""
        place = list(map(self.place.__getitem__, found))
        at = np.array(place, np.int64)
        start, size = self.start[at], self.size[at]
        ids = self.ids[np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))]
        return ids, size, list(map(self.texts.__getitem__, place))


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``ids``, the ids of ``text``, and ``decoded``, the text these ids give.

    Columns of ``docs`` with these names are replaced. ``model_file`` is read
    here, and only its tables go to the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    docs = docs.drop("ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Memory(model.value)
        for batch in sliced(batches):
            by_text = [split(text or "") for text in batch.column("text").to_pylist()]
            found = [word for words in by_text for word in words]
            first = np.cumsum([0, *map(len, by_text)])
            memory.learn(found)
            ids, size, decoded = memory.look_up(found)
            offsets = np.concatenate(([0], np.cumsum(size)))[first].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
            texts = ["".join(decoded[a:b]).removeprefix(" ") for a, b in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(texts, pa.string())], [*batch.schema.names, "ids", "decoded"])

    schema = T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(encode, schema)


def ids_digest(ids: str) -> F.Column:
    """SHA-256 of the decimal ids, joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)
