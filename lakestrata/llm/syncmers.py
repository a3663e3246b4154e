"""Fingerprints of documents from closed syncmers over their words.

A run of five words is an anchor when the least hash of its word pairs belongs
to the first or the last pair. That depends on the run alone, so a passage has
the same anchors wherever it stands, and an edit only moves those that touch it.
The 64 least anchors make the fingerprint; two fingerprints tell how much of
both texts' anchors is shared. ``anchors`` also gives their places, by which
passages can be matched up.

A NULL text counts as empty. A text without anchors has its own hash as its only one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH = 64
#: Ranges of ids that documents are dealt to, at most.
MOST_RANGES = 1000


def with_anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, an array with one entry for each run of five words in ``text``: its hash if it is an anchor, else NULL."""
    pairs, hashed = f"{name}_pairs", f"{name}_words"
    docs = docs.withColumn(hashed, F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w)))
    after = F.slice(F.col(hashed), F.lit(2), F.size(hashed))
    docs = docs.withColumn(pairs, F.slice(F.zip_with(hashed, after, lambda a, b: F.xxhash64(a, b)), F.lit(1), F.size(hashed) - 1))

    def anchor(first, k):
        second, third, last = (F.get(pairs, k + n) for n in (1, 2, 3))
        return F.when(F.least(first, last) <= F.least(second, third), F.xxhash64(first, third, last).bitwiseAND(0xFFFFFFFF))

    runs = F.slice(F.transform(pairs, anchor), F.lit(1), F.greatest(F.size(pairs) - 3, F.lit(0)))
    return docs.withColumn(name, runs).drop(pairs, hashed)


def anchors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` (of the first word, from 0) and ``anchor`` for each anchor of each text."""
    docs = with_anchors(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "runs")
    return docs.select("doc_id", F.posexplode("runs").alias("place", "anchor")).where("anchor is not null")


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, the least distinct anchors of ``text`` in order."""
    docs = with_anchors(docs, text, name)
    least = F.slice(F.sort_array(F.array_distinct(F.array_compact(name))), 1, SKETCH)
    docs = docs.withColumn(name, least)
    return docs.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(F.xxhash64(text).bitwiseAND(0xFFFFFFFF))))


def likeness(left: str, right: str) -> Column:
    """Estimated share of common anchors, from 0 to 1; equal sketches give 1."""
    least = F.slice(F.sort_array(F.array_union(left, right)), 1, SKETCH)
    return F.size(F.array_intersect(least, F.array_intersect(left, right))) / F.size(least)


def fingerprint(sketch: str) -> Column:
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the row with the next lower ``doc_id``; after the lowest comes the highest.

    Rows are dealt to ranges of ids that end at ids of the table, so the first
    row of each range is known beforehand and also goes to the end of the range above.
    Equal ids are ordered by text; rows without one come last.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    count = min(MOST_RANGES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = F.array(*(F.lit((k + 1) / count) for k in range(count)))
    ends = docs.agg(F.percentile_approx(key, shares, 10 * MOST_RANGES).alias("x"), F.max(key).alias("most")).first()
    ends = sorted({*(ends.x or []), *([] if ends.most is None else [ends.most])}) or [0]
    bounds = F.array(*map(F.lit, ends))
    own = F.size(F.filter(bounds, lambda end: end < F.col("key")))
    docs = docs.withColumn("key", key).withColumn("range", own)
    here, above = F.struct("range", F.lit(False).alias("copy")), F.struct(((F.col("range") + 1) % len(ends)).alias("range"), F.lit(True).alias("copy"))
    dealt = docs.withColumn("at", F.explode(F.when(F.get(bounds, F.col("range")) == F.col("key"), F.array(here, above)).otherwise(F.array(here))))
    order = Window.partitionBy("at.range").orderBy("at.copy", F.desc("key"), "text")
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not at.copy").drop("key", "range", "at")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of the same text with its second half overwritten, and their likeness.

    The second half of the characters gives way to as many of the beginning of
    the next document. ``near_next`` is the likeness to that document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(with_sketch(docs, "text", "sketch"), ["text", "sketch"]).withColumn("next_sketch", F.col("next.sketch"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next.text", F.lit(1), half))
    both = both.withColumn("n_chars", size.cast("bigint")).withColumn("edited", edited).drop("text", "next")
    return with_sketch(both, "edited", "edited_sketch").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("sketch").alias("fingerprint"),
        fingerprint("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"),
        likeness("sketch", "next_sketch").alias("near_next"),
    )
