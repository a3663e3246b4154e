"""Previous and next rows within each key's ordered sequence, without one task per key.

A window partitioned by the key sends all rows of a key to one task, so a key
holding a third of all rows would stall the job. Here rows are
range-partitioned on ``(key, order)``: a large key spans several ranges. Each
range computes ``lag``/``lead`` locally; a row at the start or end of its range
takes its neighbour from the last row of the previous range or the first row
of the next one, read from a table of one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.operators.staging import stored


def with_neighbours(
    df: DataFrame, key: str, order: str, cols: Sequence[str], prev: bool = True, nxt: bool = True, partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_{c}`` and/or ``next_{c}`` for each ``c`` in ``cols``: the value on the row before or
    after, in ascending ``order`` within the same ``key`` (NULL at either end of the key's sequence).

    ``order`` must be unique within a key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first())
    # Stored, since both uses below must see the same sampled range bounds.
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()))
    local = Window.partitionBy("_range", key).orderBy(F.col(order).asc_nulls_first())
    local_cols = [F.row_number().over(local).alias("_pos"), F.count(F.lit(1)).over(Window.partitionBy("_range", key)).alias("_run")]
    for c in cols:
        if prev:
            local_cols.append(F.lag(c).over(local).alias(f"_lag_{c}"))
        if nxt:
            local_cols.append(F.lead(c).over(local).alias(f"_lead_{c}"))
    stepped = ranged.select("*", *local_cols)

    row = F.struct(F.col(key).alias("k"), *[F.col(c).alias(c) for c in cols])
    position = F.struct(F.col(key).isNotNull(), F.col(key), F.col(order).isNotNull(), F.col(order))
    edges = ranged.groupBy("_range").agg(F.min_by(row, position).alias("_first"), F.max_by(row, position).alias("_last"))
    # One row per non-empty range: a running window over at most `n` rows.
    across = Window.partitionBy(F.lit(0)).orderBy("_range")
    edges = edges.select("_range", F.lag("_last").over(across).alias("_before"), F.lead("_first").over(across).alias("_after"))

    joined = stepped.join(F.broadcast(edges), on="_range", how="inner")
    out = []
    for c in cols:
        if prev:
            from_before = (F.col("_pos") == 1) & F.col("_before.k").eqNullSafe(F.col(key))
            out.append(F.when(from_before, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}"))
        if nxt:
            from_after = (F.col("_pos") == F.col("_run")) & F.col("_after.k").eqNullSafe(F.col(key))
            out.append(F.when(from_after, F.col(f"_after.{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}"))
    return joined.select(*df.columns, *out)


def with_running_total(df: DataFrame, key: str, order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` up to this one, in ascending ``order``.

    ``order`` must be unique within a key; NULL is a key like any other. A key that spans several
    ranges takes over its total from the ranges before, read from a table of at most one row per range.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first())
    # Stored, since both uses below must see the same sampled range bounds.
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()))
    parts = ranged.groupBy("_range", key).agg(F.sum(value).alias("_part"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_range", F.struct(F.col(key).alias("k")).alias("_key"), F.sum("_part").over(before).alias("_carried")).filter("_carried IS NOT NULL")
    local = Window.partitionBy("_range", key).orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(value).over(local)
    joined = ranged.withColumn("_total", total).join(F.broadcast(carried), on="_range", how="left")
    continued = F.when(F.col("_key.k").eqNullSafe(F.col(key)), F.col("_carried"))
    return joined.select(*df.columns, (F.col("_total") + F.coalesce(continued, F.lit(0))).alias(name))
