"""Turns texts into fill-in-the-middle examples, from texts stored in seekable compressed frames.

``framed`` stores each text as independent zstandard frames. Every frame holds
whole units, a unit being a word with the white space before it, and says how
many units there are up to its end. ``fill_in_middle`` picks two cuts among the
units, decompresses only the frames that the cuts fall into, and takes all other
frames over as they are. So a corpus is framed once and cut anew for each epoch,
with another seed, and a long text is never held as a whole.

The results are frames too: joined, they are a valid ``.zst`` file of the example.
Their digests are taken frame by frame.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from zstandard import ZstdCompressor, ZstdDecompressor

from lakestrata.llm.words import SPACED, flat, sliced, words

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDER = {"spm": (SUFFIX, PREFIX, MIDDLE), "psm": (PREFIX, SUFFIX, MIDDLE)}
#: Percent of texts that are rearranged, and percent of these that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
#: A frame ends with the unit that reaches so many bytes.
FRAME_BYTES = 32 << 10
_UNIT = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

#: Examples that leave a task together.
_ROWS = 200

_FRAMES = T.ArrayType(T.StructType([T.StructField("data", T.BinaryType()), T.StructField("units", T.LongType())]))
_FRAMES_ARROW = pa.list_(pa.struct([("data", pa.binary()), ("units", pa.int64())]))


def framed(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``docs`` with ``frames`` instead of ``text``: the compressed ``data`` of each frame and the ``units`` up to its end.

    A column of ``docs`` named ``frames`` is replaced. A NULL or empty text has no frames.
    """
    docs = docs.drop("frames")
    rest = [f for f in docs.schema if f.name != "text"]

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = ZstdCompressor()
        for batch in sliced(batches):
            data, offsets = flat(batch.column("text"))
            found = words(data, offsets, SPACED)
            rows = []
            for k, (begin, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), strict=False)):
                ends = found.end[found.first[k] : found.first[k + 1]]
                if end > (ends[-1] if len(ends) else begin):
                    ends = np.append(ends, end)  # White space at the end is a unit of its own.
                frames, at = [], begin
                while at < end:
                    units = min(int(np.searchsorted(ends, at + frame_bytes)) + 1, len(ends))
                    frames.append({"data": compressor.compress(data[at : ends[units - 1]].tobytes()), "units": units})
                    at = int(ends[units - 1])
                rows.append(frames)
            kept = [batch.column(f.name) for f in rest]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(rows, _FRAMES_ARROW)], [*(f.name for f in rest), "frames"])

    return docs.mapInArrow(compress, T.StructType([*rest, T.StructField("frames", _FRAMES)]))


class Cutter:
    """Cuts framed texts and puts the parts in another order."""

    def __init__(self) -> None:
        self.compress, self.decompress = ZstdCompressor().compress, ZstdDecompressor().decompress

    def part(self, frames: list[dict], begin: int, end: int) -> list[bytes]:
        """Frames of the units from ``begin`` up to ``end``. Only frames with more units than these are decompressed."""
        out, first = [], 0
        for frame in frames:
            lo, hi = max(begin, first), min(end, frame["units"])
            if lo < hi:
                data = frame["data"]
                if hi - lo < frame["units"] - first:
                    text = self.decompress(data)
                    ends = [0, *(m.end() for m in _UNIT.finditer(text))]
                    data = self.compress(text[ends[lo - first] : ends[hi - first]])
                out.append(data)
            first = frame["units"]
        return out

    def contains(self, frames: list[dict], marks: Iterable[bytes]) -> bool:
        """Whether a mark stands in the text. Marks hold no white space, so none spans two frames."""
        return any(mark in text for text in map(self.decompress, (f["data"] for f in frames)) for mark in marks)

    def digest(self, frames: Iterable[bytes]) -> str:
        digest = sha256()
        for frame in frames:
            digest.update(self.decompress(frame))
        return digest.hexdigest()

    def characters(self, frames: Iterable[bytes]) -> int:
        return sum(len(self.decompress(frame).decode()) for frame in frames)

    def restored(self, frames: list[bytes], form: str) -> list[bytes]:
        """The frames of the original text, put back in order from those of an example."""
        if form == "plain":
            return frames
        parts: dict[bytes, list[bytes]] = {}
        for frame in frames:
            mark = self.decompress(frame)
            if mark in ORDER[form]:
                current = parts.setdefault(mark, [])
            else:
                current.append(frame)
        return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def draws(seed: int, doc_id: object) -> list[int]:
    """Four repeatable random numbers below 2**32 for a document."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, seed: int) -> DataFrame:
    """An example from each text of ``docs``, which has ``doc_id`` and the ``frames`` that ``framed`` gives.

    ``n`` is the number of units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``; empty texts and those that contain a mark are always plain. ``output`` holds the frames of the
    example, ``prefix_chars`` and ``middle_chars`` the code points of these parts, NULL for plain texts.
    ``output_sha256`` is the digest of the example, ``restored_sha256`` that of the text rebuilt from it,
    so readers can verify both. Everything follows from ``seed``, ``doc_id`` and the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, compressor = Cutter(), ZstdCompressor()
        marks = {mark: compressor.compress(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
        for batch in (batch.slice(k, _ROWS) for batch in batches for k in range(0, batch.num_rows, _ROWS)):
            rows = []
            for doc_id, frames in zip(batch.column("doc_id").to_pylist(), batch.column("frames").to_pylist(), strict=True):
                frames = frames or []
                n = frames[-1]["units"] if frames else 0
                one, two, rearranged, suffix_first = draws(seed, doc_id)
                row = {"n": n, "form": "plain", "output": [f["data"] for f in frames]}
                if n and rearranged % 100 < REARRANGED and not cutter.contains(frames, marks):
                    row["form"] = "spm" if suffix_first % 100 < SUFFIX_FIRST else "psm"
                    a, b = sorted((one % (n + 1), two % (n + 1)))
                    parts = {PREFIX: cutter.part(frames, 0, a), MIDDLE: cutter.part(frames, a, b), SUFFIX: cutter.part(frames, b, n)}
                    row["output"] = [frame for mark in ORDER[row["form"]] for frame in (marks[mark], *parts[mark])]
                    row["prefix_chars"], row["middle_chars"] = cutter.characters(parts[PREFIX]), cutter.characters(parts[MIDDLE])
                row["output_sha256"] = cutter.digest(row["output"])
                row["restored_sha256"] = cutter.digest(cutter.restored(row["output"], row["form"]))
                rows.append(row)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *pa.RecordBatch.from_pylist(rows, made).columns], ["doc_id", *made.names])

    made = pa.schema(
        [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
        + [("output", pa.list_(pa.binary())), ("output_sha256", pa.string()), ("restored_sha256", pa.string())]
    )
    schema = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output array<binary>, output_sha256 string, restored_sha256 string"
    return docs.select("doc_id", "frames").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")
