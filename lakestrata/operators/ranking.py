"""Ranking over a total order without gathering all rows into one task.

A plain ``Window.orderBy`` with no partition key moves every row to a single
task. Here rows are range-partitioned on the sort key (equal keys always land
in the same range), ranked inside each range, and shifted by the number of
rows in all earlier ranges. Only one row per range (its size) is combined
globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.operators.staging import stored


def global_rank(df: DataFrame, order: Sequence[Column], rank_name: str, method: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_name``: ``rank`` (1 + rows strictly before, ties share) or ``row_number`` over ``order``.

    For ``row_number`` the order must be total (no ties), or equal rows get
    arbitrary but distinct numbers.
    """
    if method not in ("rank", "row_number"):
        raise ValueError("method must be 'rank' or 'row_number'")
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, since both uses below must see the same sampled range bounds.
    ranged = stored(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    local_fn = F.rank() if method == "rank" else F.row_number()
    ranked = ranged.withColumn("_local_rank", local_fn.over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranked.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: a running total over at most `n` rows.
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranked.join(F.broadcast(offsets), on="_range", how="inner")
        .withColumn(rank_name, (F.col("_local_rank") + F.col("_offset")).cast("int"))
        .drop("_range", "_local_rank", "_offset")
    )
