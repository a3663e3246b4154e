"""Intermediate results that are computed once, and over how many tasks to deal out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# So many order lines are parsed, sorted or grouped by one task, few enough to stay in its memory.
ROWS_PER_TASK = 400_000


def row_tasks(rows: DataFrame, per_task: int = ROWS_PER_TASK) -> int:
    """Over how many tasks to deal out ``rows``, so that the share of each fits in its memory."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // per_task))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, from which lost tasks read it again.

    Needed wherever a result is used twice and computing it again could differ,
    as with range partitions, whose bounds are sampled anew each time.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        conf = df.sparkSession.conf
        context.setCheckpointDir(conf.get("spark.checkpoint.dir", None) or conf.get("spark.sql.warehouse.dir"))
    return df.checkpoint()
