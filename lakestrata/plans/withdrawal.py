"""Takes faulty landing files back out of bronze, silver and gold.

The names of withdrawn files are kept, and ``append_landed_lines`` leaves
their lines out, so a file that is delivered again stays out. Lines that a
withdrawn file had replaced return in their latest remaining version. The
order dates to correct are stored before silver changes, so a run that stops
halfway is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.joins import hashed
from lakestrata.plans import gold, silver
from lakestrata.plans.corrections import forget_days, note_days, noted_days

BRONZE_LINES = ("bronze", "bronze_order_items")
WITHDRAWN_FILES = ("bronze", "withdrawn_files")


def without_withdrawn(store, lines: DataFrame) -> DataFrame:
    """``lines``, a table or a stream, except those of withdrawn files."""
    if not store.exists(*WITHDRAWN_FILES):
        return lines
    return lines.join(store.read(*WITHDRAWN_FILES), on="landing_file", how="left_anti").select(*lines.columns)


def append_landed_lines(store, lines: DataFrame) -> None:
    """Append landed lines to the bronze table, except those of withdrawn files."""
    store.append(without_withdrawn(store, lines), *BRONZE_LINES)


def withdraw_files(
    store, files: DataFrame, dimensions: tuple[DataFrame, DataFrame, DataFrame], dates: DataFrame, bronze: DataFrame | None = None,
) -> None:
    """Withdraw the landing files named in ``files`` (column ``landing_file``) and correct silver and gold.

    ``bronze`` holds all landed lines where they are kept elsewhere than in the bronze table,
    which is otherwise rewritten without those files.
    """
    if store.exists(*WITHDRAWN_FILES):
        files = files.select("landing_file").union(store.read(*WITHDRAWN_FILES))
    store.overwrite(files.select("landing_file").filter(F.col("landing_file").isNotNull()).distinct(), *WITHDRAWN_FILES)
    withdrawn = store.read(*WITHDRAWN_FILES)
    if bronze is None:
        store.rewrite(*BRONZE_LINES, lambda lines: without_withdrawn(store, lines))
        bronze = store.read(*BRONZE_LINES)

    stored = store.read(*silver.SILVER_LINES_TABLE)
    lost = store.stage(stored.join(withdrawn, on="landing_file", how="left_semi").select(*silver.ORDER_KEY, "order_date"), "silver", "lost_lines")
    remaining = store.stage(
        without_withdrawn(store, bronze).join(hashed(lost.select(*silver.ORDER_KEY)), on=silver.ORDER_KEY, how="left_semi"), "silver", "remaining_lines"
    )
    restored = store.stage(silver.silver_order_lines(remaining, *dimensions), "silver", "restored_lines")
    note_days(store, [r[0] for r in lost.select("order_date").union(restored.select("order_date")).distinct().collect()])
    touched = noted_days(store)
    if not touched:
        return
    valid = stored.filter(silver.partition_in("order_date", touched)).join(withdrawn, on="landing_file", how="left_anti")
    # After a stop between two days, a restored line may already be in place.
    valid = valid.join(hashed(restored.select(*silver.ORDER_KEY)), on=silver.ORDER_KEY, how="left_anti")
    store.replace_partitions(valid.select(*stored.columns).union(restored.select(*stored.columns)), *silver.SILVER_LINES_TABLE, touched)
    gold.refresh_gold(store, store.read(*silver.SILVER_LINES_TABLE), dates, touched)
    forget_days(store)
