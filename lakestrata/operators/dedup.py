"""Deduplication by business key with a deterministic winner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys`` value: the first by ``order``. NULL keys form one group.

    Spark plans this as a shuffle on the keys and a per-key sort; the
    ``row_number() = 1`` filter lets Catalyst insert a group limit before the
    shuffle, so repeated rows are thinned out map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep_rank", F.row_number().over(w)).filter(F.col("_keep_rank") == 1).drop("_keep_rank")


def least_row(df: DataFrame, keys: Sequence[str], order_key: Column) -> DataFrame:
    """Keep one row per ``keys`` value: the one with the least ``order_key`` (a struct).

    An aggregate (``min_by``), which Spark combines map-side: a key held by a
    third of all rows reaches the shuffle as one row per task. Rows with equal
    ``order_key`` must be equal in the other columns, since any may win.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order_key).alias("_least"))
    return picked.select(*[F.col(f"_least.{c}").alias(c) if c in rest else F.col(c) for c in df.columns])


def nulls_last_key(*parts: Column) -> Column:
    """Order struct sorting each part ascending with NULLs last: (is NULL, value) per part."""
    return F.struct(*[e for i, p in enumerate(parts) for e in (p.isNull().alias(f"n{i}"), p.alias(f"v{i}"))])


def descending_time(c: str) -> Column:
    """Interval from a timestamp to the epoch: ascending in it means latest first, with no time zone involved."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch - F.col(c).cast("timestamp_ntz")


def keep_least(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys`` value: the least by ``order_cols`` ascending, NULLs last.

    Rows equal in every order column must be equal in the rest (the order
    columns are all non-key columns, or the others follow from them).
    """
    return least_row(df, keys, nulls_last_key(*[F.col(c) for c in order_cols]))


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]
