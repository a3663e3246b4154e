"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A document's set holds its distinct shingles, runs of five words in lower case.
Documents with equal sets form a class, and one member stands for it. A sketch
deals the shingles to 256 buckets and keeps, for the least hash of each, the
number of leading zeros and ten bits of mantissa. Classes that agree on all six
registers of one of 42 bands may be near: they meet in groups, in which sketches
estimate the similarity, and whole sets decide about what is not clearly apart.
Two sets of similarity 0.85 share no band with a probability below one in 10^8.

Very large groups are dealt into blocks that meet two by two, so a task holds
two blocks at most and returns no more links than documents.

A text with fewer than five words, but not none, has all its words as its only
shingle. Without words (NULL and empty texts too) a document is linked with
nothing. Repeated rows are copies of each other. A NULL ``doc_id`` is no
candidate for ``component_id`` unless its whole component has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.components import connected_components, stored
from lakestrata.llm.words import SPACED, flat, hashes, mixed, shingles, sliced, words

WIDTH = 5
BUCKETS, BANDS, ROWS = 256, 42, 6
#: Shingles and documents that one block of a group holds.
BLOCK_SHINGLES, BLOCK_DOCS = 500_000, 500
_PICK = np.random.default_rng(7)
#: Where a register looks, in turn, if no shingle fell into its own bucket.
_TURNS = np.array([_PICK.permutation(BUCKETS) for _ in range(BUCKETS)])
_SALT = _PICK.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
#: Chance that two different least hashes give the same register.
_ACCIDENT = 1 / 3 / 1024


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, one text after the other, and where each text's begin."""
    data, offsets = flat(texts)
    found = words(data, offsets, SPACED)
    hashed, text = shingles(hashes(data, found), found.first, width)
    order = np.lexsort((hashed, text))
    hashed, text = hashed[order], text[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
    return hashed[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def registers(hashed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``BUCKETS`` registers for each set; all sets have members."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bucket = (hashed >> np.uint64(56)).astype(np.int64)
    new = np.ones(len(hashed), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (row[1:] != row[:-1])
    rest = hashed[new] & np.uint64((1 << 56) - 1)
    bits = np.frexp((rest >> np.uint64(4)).astype(np.float64))[1].astype(np.uint64)
    mantissa = (rest << (np.uint64(56) - bits - np.uint64(4))) >> np.uint64(45) & np.uint64(1023)
    out = np.full((len(first) - 1, BUCKETS), -1, np.int32)
    out[row[new], bucket[new]] = (np.uint64(52) - bits) << np.uint64(10) | mantissa
    own = out.copy()
    at, register = np.nonzero(out < 0)
    for turn in range(BUCKETS):
        if not len(at):
            break
        value = own[at, _TURNS[register, turn]]
        out[at, register] = value
        at, register = at[value < 0], register[value < 0]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    used = mixed(sketches[:, : BANDS * ROWS].astype(np.uint64) + _SALT)
    return mixed(np.add.reduce((used * _SALT).reshape(len(used), BANDS, ROWS), axis=2))


def _set_ids(hashed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128 bits of each set, whatever the order of its members; zero for an empty set."""
    full = np.flatnonzero(np.diff(first))
    out = np.zeros((len(first) - 1, 2), np.uint64)
    if len(full):
        for k in range(2):
            out[full, k] = np.add.reduceat(mixed(hashed ^ _SALT[k]), first[full])
    return out


def _binary(ids: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in ids], pa.binary())


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        hashed, first = shingle_sets(batch.column("text"), WIDTH)
        full = np.diff(first) > 0
        keys = band_keys(registers(hashed, np.append(first[:-1][full], len(hashed)))) if full.any() else np.zeros((0, BANDS), np.uint64)
        offsets = np.concatenate(([0], np.cumsum(full * BANDS))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(first), pa.int64()),
                _binary(_set_ids(hashed, first)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
            ],
            ["doc_id", "n_shingles", "set_id", "bands"],
        )


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text, if it is still the one that its row was chosen for."""
    for batch in sliced(batches):
        hashed, first = shingle_sets(batch.column("text"), WIDTH)
        offsets = pa.array((first * 8).astype(np.int32)).buffers()[1]
        sets = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, pa.py_buffer(hashed.tobytes())])
        same = pa.array([a == b for a, b in zip(_binary(_set_ids(hashed, first)).to_pylist(), batch.column("set_id").to_pylist(), strict=True)])
        yield pa.RecordBatch.from_arrays([batch.column("candidates"), batch.column("blocks"), batch.column("set_id"), sets], ["candidates", "blocks", "set_id", "shingles"]).filter(same)


def _joined(near: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of two or more rows that a symmetric matrix ties together."""
    left = np.ones(len(near), bool)
    for row in range(len(near)):
        if left[row]:
            group = front = np.array([row])
            left[row] = False
            while len(front):
                front = np.flatnonzero(near[front].any(axis=0) & left)
                left[front] = False
                group = np.concatenate((group, front))
            if len(group) > 1:
                yield group


def similar_groups(sets: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """Indices of sets that links of ``percent`` similarity or more tie together."""
    size = np.array([len(s) for s in sets])
    sketches = registers(np.concatenate(sets), np.concatenate(([0], np.cumsum(size))))
    least = percent / 100
    floor = least - 6 * np.sqrt(least * (1 - least) / BUCKETS)
    alike = np.stack([(sketches == row).mean(axis=1) for row in sketches])
    for group in _joined((alike - _ACCIDENT) / (1 - _ACCIDENT) >= floor):
        members = np.concatenate([sets[k] for k in group])
        row = np.repeat(np.arange(len(group)), size[group])
        _, column, count = np.unique(members, return_inverse=True, return_counts=True)
        shared = count > 1
        row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(group), len(group)), np.float32)
        for start in range(0, int(shared.sum()), 2048):
            a, b = np.searchsorted(column, [start, start + 2048])
            holds = np.zeros((len(group), 2048), np.float32)
            holds[row[a:b], column[a:b] - start] = 1
            both += holds @ holds.T
        either = size[group][:, None] + size[group][None, :] - both
        for linked in _joined(100 * both.astype(np.int64) >= percent * either.astype(np.int64)):
            yield group[linked]


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked where their sets have ``percent`` similarity or more;
    ``component_id`` is the least ``doc_id`` that links reach. The document with
    that id is the one to keep.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = stored(docs.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>"))
    classes = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = stored(classes.withColumn("node", F.xxhash64("set_id")))

    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("band", "hub")
    grouped = connected_components(banded.join(shared, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    grouped = grouped.union(grouped.select("root", "root").distinct()).toDF("node", "candidates")

    members = stored(classes.select("node", "set_id", "doc_id", "n_shingles").join(grouped, "node"))
    sizes = members.groupBy("candidates").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCS)).cast("int").alias("count")
    )
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("count")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("count") - 1), lambda k: F.array(F.least(own, k), F.greatest(own, k)))
    members = members.join(sizes, "candidates").select("doc_id", "set_id", "candidates", meets.alias("blocks"))
    texts = docs.join(members.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")))
    sets = texts.select("text", "set_id", "candidates", "blocks").mapInArrow(_with_sets, "candidates bigint, blocks array<array<int>>, set_id binary, shingles binary")

    def link(table: pa.Table) -> pa.Table:
        held = dict(zip(table.column("set_id").to_pylist(), table.column("shingles").to_pylist(), strict=True))
        ids = list(held)
        pairs = [
            (ids[k], root)
            for group in similar_groups([np.frombuffer(held[i], np.uint64) for i in ids], percent)
            for root in [min(ids[k] for k in group)]
            for k in group
            if ids[k] != root
        ]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})

    met = sets.select("candidates", F.explode("blocks").alias("blocks"), "set_id", "shingles")
    links = connected_components(met.groupBy("candidates", "blocks").applyInArrow(link, "a binary, b binary")).toDF("set_id", "root")
    rooted = classes.select("set_id", "doc_id").join(links, "set_id", "left").select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = rooted.join(least, "root").select("set_id", "component_id")
    found = sketched.select("doc_id", "n_shingles", "set_id").join(components, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of each component of ``docs``, unchanged: one with the least ``doc_id``.

    Rows without words all stay. Of repeated rows one stays, and rows without
    a ``doc_id`` stay.
    """
    found = stored(near_duplicates(docs, percent))
    out = docs.join(found.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("kept and n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id")
    return out.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        out.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    )
