"""Filters by the keys that another table refers to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.staging import row_tasks, stored


def referenced_rows(dim: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Rows of ``dim`` whose ``key`` occurs (non-null, exact match) in ``fact``; ``dim``'s repeats stay.

    The fact's keys are deduplicated first (combined map-side, so a key on a
    third of all lines shrinks to one row per task), then a left-semi join
    keeps each dimension row at most once per own occurrence.
    """
    return dim.join(distinct_keys(fact, key), on=key, how="left_semi")


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``key``."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


#: Up to so many rows, a table of a few short columns is small enough for Spark to broadcast.
BROADCAST_ROWS = 100_000


#: How many of the most frequent keys are spread over tasks, and over how many each.
FREQUENT_KEYS = 200
SLICES = 32


def hashed(keys: DataFrame) -> DataFrame:
    """``keys``, stored rows to filter or mark many more rows by, so that these need not be sorted for the join."""
    return keys.hint("shuffle_hash") if keys.count() > BROADCAST_ROWS else keys


def frequent_keys(df: DataFrame, key: str) -> list:
    """The most frequent non-null values of ``key``, from a sketch of bounded size."""
    items = df.filter(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {FREQUENT_KEYS}, 10000)")).first()[0]
    return [item["item"] for item in items or []]


def look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "left", keys_from: DataFrame | None = None) -> DataFrame:
    """``rows`` joined to ``table``, which has few columns, one row per ``key`` and far fewer rows.

    Spark broadcasts ``table`` while it is small. A larger one is joined by shuffle through
    hash tables: the many rows stream past them, where a merge join would sort them all first.
    Rows of a frequent key, or of none, are then spread over ``SLICES`` tasks, each with a copy of
    the key's entry. Frequent keys are looked for in ``keys_from``, where ``rows`` are costly to compute twice.
    The number of tasks grows with the rows, so that none holds more than its memory takes.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(table, on=key, how=how)
    source = rows if keys_from is None else keys_from
    # Not fewer than Spark's own number, to which it would deal the rows out again.
    tasks = max(row_tasks(source), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    frequent = F.col(key).isin(frequent_keys(source, key))
    slices = F.when(frequent, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(F.lit(0)))
    spread = F.when(F.col(key).isNull() | frequent, F.pmod(F.xxhash64(*rows.columns), F.lit(SLICES)).cast("int")).otherwise(0)
    entries = table.withColumn("_slice", F.explode(slices)).hint("shuffle_hash")
    return rows.withColumn("_slice", spread).repartition(tasks, key, "_slice").join(entries, on=[key, "_slice"], how=how).drop("_slice")


#: Bits of a key filter: so many per key, up to so many in all (32 MB), and so many in one of its rows.
BITS_PER_KEY = 16
MOST_BITS = 1 << 28
ROW_BITS = 1 << 16


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key may be among ``keys``, and the others, whose key surely is not.

    ``keys`` are stored rows holding only the key columns, of the same types as in ``rows``. Their hashes are
    marked in a bitmap, which is broadcast, so that no row is shuffled to tell the two apart. About one
    row in sixteen is taken for a possible match wrongly; the more, the further ``keys`` outgrow the bitmap.
    """
    bits = ROW_BITS
    while bits < min(MOST_BITS, BITS_PER_KEY * keys.count()):
        bits *= 2
    slot = F.pmod(F.xxhash64(*keys.columns), F.lit(bits))
    marks = keys.select(slot.alias("slot")).selectExpr("slot div 64 AS word", "shiftleft(1L, int(slot % 64)) AS marks")
    words = rows.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("marks"))
    bitmap = stored(
        words.union(marks).groupBy("word").agg(F.bit_or("marks").alias("marks"))
        .groupBy(F.expr(f"word div {ROW_BITS // 64}").alias("_row"))
        .agg(F.array_sort(F.collect_list(F.struct("word", "marks")))["marks"].alias("_words"))
    )
    marked = rows.withColumn("_slot", slot).withColumn("_row", F.expr(f"_slot div {ROW_BITS}")).join(F.broadcast(bitmap), on="_row")
    possible = F.expr(f"getbit(get(_words, int(_slot div 64 % {ROW_BITS // 64})), int(_slot % 64)) = 1")
    return marked.filter(possible).select(*rows.columns), marked.filter(~possible).select(*rows.columns)


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with whether their key is among ``keys`` in ``_held``.

    An outer join, since Spark would move a semi join below the filter of possible matches, to all rows.
    """
    return rows.join(keys.distinct().withColumn("_held", F.lit(True)).hint("shuffle_hash"), on=keys.columns, how="left")


def having_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose key is among the stored ``keys``; of many rows only the possible matches are shuffled."""
    if keys.count() <= BROADCAST_ROWS:
        return rows.join(keys, on=keys.columns, how="left_semi")
    return _marked(split_by_keys(rows, keys)[0], keys).filter("_held").select(*rows.columns)


def lacking_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose key is not among the stored ``keys``; of many rows only the possible matches are shuffled."""
    if keys.count() <= BROADCAST_ROWS:
        return rows.join(keys, on=keys.columns, how="left_anti")
    possible, others = split_by_keys(rows, keys)
    return others.union(_marked(possible, keys).filter("_held IS NULL").select(*rows.columns))


def most_frequent(rows: DataFrame, key: str) -> DataFrame:
    """The most frequent non-null values of ``key``, as many as can be broadcast, stored."""
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    return stored(counts.orderBy(F.desc("count"), key).limit(BROADCAST_ROWS).select(key))
