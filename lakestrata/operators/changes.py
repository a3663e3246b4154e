"""Change data: current state from a change feed, state as of a time, snapshot diffs and SCD2 history.

A change feed has a key, an operation (INSERT, UPDATE, DELETE), a sequence
number that orders the changes of a key, a change time and value columns.
Identical re-deliveries share their sequence number and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.calendar import ntz_literal
from lakestrata.operators.sequence import with_neighbours

DELETE = "DELETE"


def latest_change(feed: DataFrame, key: str, seq: str, cols: Sequence[str]) -> DataFrame:
    """The change with the greatest ``seq`` per key, as columns ``key, *cols``.

    ``max_by`` is an ordinary aggregate, so Spark combines it map-side before
    the shuffle: a key with millions of changes still sends one row per task.
    Re-delivered copies are identical, so they cannot change the winner.
    """
    picked = feed.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_last"))
    return picked.select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])


def apply_changes(feed: DataFrame, key: str, seq: str, op: str, value_cols: Sequence[str], extra_cols: Sequence[str] = ()) -> DataFrame:
    """Current state: per key the latest change, dropped when it is a DELETE."""
    cols = [op, *value_cols, seq, *extra_cols]
    last = latest_change(feed, key, seq, cols)
    return last.filter(F.col(op) != F.lit(DELETE)).select(key, *value_cols, seq, *extra_cols)


def state_as_of(feed: DataFrame, time_col: str, as_of, key: str, seq: str, op: str, value_cols: Sequence[str], extra_cols: Sequence[str] = ()) -> DataFrame:
    """State from the changes made at or before ``as_of`` only; the filter is pushed to the scan."""
    return apply_changes(feed.filter(F.col(time_col) <= ntz_literal(as_of)), key, seq, op, value_cols, extra_cols)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str]) -> DataFrame:
    """Inserts, updates and deletes that turn snapshot ``old`` into ``new``.

    One full outer join on the key; values compare NULL-safe, so a NULL that
    stays NULL is no change. Output: ``key, change_type`` and ``old_*``/``new_*``
    for each compared column.
    """
    o = old.select(key, *[F.col(c).alias(f"old_{c}") for c in compare_cols], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"new_{c}") for c in compare_cols], F.lit(True).alias("_in_new"))
    joined = o.join(n, on=key, how="full_outer")
    same = F.lit(True)
    for c in compare_cols:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    out = [key, change.alias("change_type")]
    for c in compare_cols:
        out += [f"old_{c}", f"new_{c}"]
    return joined.select(*out).filter(F.col("change_type").isNotNull())


def scd2_history(
    feed: DataFrame, key: str, seq: str, op: str, time_col: str, value_cols: Sequence[str],
    start_name: str = "__START_AT", end_name: str = "__END_AT", start_seq_name: str = "start_seq",
) -> DataFrame:
    """Type 2 history: one row per version with the time span it was valid.

    Changes are walked per key by ``seq``. An INSERT or UPDATE opens a version
    when none is open or its values differ (NULL-safe) from the open one;
    otherwise it changes nothing. Opening closes the previous version and a
    DELETE closes the open one. The walk needs each change's predecessor (to
    find openings) and each opening's successor event (to find its closing);
    both come from ``with_neighbours``, which splits a key with very many
    changes over several tasks, and late changes simply sort into place.
    """
    changes = feed.dropDuplicates([key, seq])
    walked = with_neighbours(changes, key, seq, [op, *value_cols], nxt=False)
    differs = F.lit(False)
    for c in value_cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    prev_op = F.col(f"prev_{op}")
    opens = (F.col(op) != F.lit(DELETE)) & (prev_op.isNull() | (prev_op == F.lit(DELETE)) | differs)
    events = walked.withColumn("_opens", opens).filter(F.col("_opens") | (F.col(op) == F.lit(DELETE)))
    events = events.select(key, seq, time_col, "_opens", *value_cols)
    closed = with_neighbours(events, key, seq, [time_col], prev=False)
    return closed.filter("_opens").select(
        key,
        *value_cols,
        F.col(time_col).alias(start_name),
        F.col(f"next_{time_col}").alias(end_name),
        F.col(seq).alias(start_seq_name),
    )
