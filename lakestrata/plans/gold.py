"""Gold layer: daily revenue by calendar attributes, category and brand, and reports on it.

Each silver line is paired with every calendar row of its ``order_date`` (a
repeated calendar date repeats the line, as the calendar export dictates),
then grouped. Revenue is summed as DECIMAL so the total does not depend on
row order, and cast to DOUBLE on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.staging import row_tasks
from lakestrata.plans.silver import partition_in

GOLD_KEYS = ["order_date", "day_name", "quarter", "year", "category_name", "brand_name"]
GOLD_COLUMNS = GOLD_KEYS + ["revenue", "line_items", "orders"]
GOLD_TABLE = ("gold", "gold_daily_category_revenue")

# Cents are exact in this decimal.
CENTS = "decimal(38,2)"
# Any amount written with up to ten decimals is exact in this decimal.
AMOUNT = "decimal(38,10)"


def exact_sum(col: str, dtype: str = CENTS) -> Column:
    """Sum a money column exactly (as DECIMAL) and return a DOUBLE.

    Binary doubles summed in a different order can differ in the last bit,
    which would break ties between equal totals; the decimal sum cannot.
    Only where an amount or the sum is too large for DECIMAL are doubles summed.
    """
    amount = F.col(col).try_cast(dtype)
    exact = F.when(F.count(amount) == F.count(F.col(col)), F.try_sum(amount))
    return F.coalesce(exact.cast("double"), F.sum(F.col(col).cast("double")))


def daily_category_revenue(silver_lines: DataFrame, silver_dates: DataFrame, counted_in: DataFrame | None = None) -> DataFrame:
    """Revenue, line count and distinct orders per day, calendar attributes, category and brand.

    The distinct order count is planned by Spark as a two-stage aggregation keyed
    first by (group, order_id), so no group is ever gathered into one task. The few columns
    needed are dealt out by that key first: nearly every line has a key of its own, so sums
    made before the shuffle would take more memory and more bytes than the lines. The number of
    tasks grows with the lines, counted in ``counted_in`` where ``silver_lines`` are costly to compute twice.
    Lines are grouped before the calendar is attached, which keeps those many keys short. As all
    of a group's lines have one date, each calendar row repeats the group as a whole.
    """
    amount = F.col("line_total").try_cast(CENTS)
    group = ["order_date", "category_name", "brand_name"]
    dealt = silver_lines.select(*group, "order_id", "line_total").repartition(
        row_tasks(silver_lines if counted_in is None else counted_in), *group, "order_id"
    )
    daily = dealt.groupBy(*group).agg(
        F.when(F.count(amount) == F.count("line_total"), F.try_sum(amount)).alias("exact"),
        F.sum("line_total").alias("rough"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )
    dates = silver_dates.select("order_date", "day_name", "quarter", "year")
    return (
        daily.join(dates, on="order_date", how="left")
        .groupBy(*GOLD_KEYS)
        .agg(
            F.coalesce(F.try_sum("exact").cast("double"), F.sum("rough")).alias("revenue"),
            F.sum("lines").alias("line_items"),
            F.max("orders").alias("orders"),
        )
    )


def category_totals(gold: DataFrame) -> DataFrame:
    """Per category: total revenue, lines and order groups (an order counts once per gold group)."""
    return gold.groupBy("category_name").agg(
        exact_sum("revenue").alias("revenue"),
        F.sum("line_items").cast("bigint").alias("line_items"),
        F.sum("orders").cast("bigint").alias("order_groups"),
    )


def refresh_gold(store, silver_lines: DataFrame, silver_dates: DataFrame, touched_dates: list | None = None) -> None:
    """Store gold; with ``touched_dates`` recompute and replace only those days.

    Gold is partitioned by ``order_date``. The silver read is filtered to the
    touched days before aggregating, so with a partitioned silver table only
    those partitions are scanned.
    """
    layer, name = GOLD_TABLE
    if touched_dates is None or not store.exists(layer, name):
        store.overwrite(daily_category_revenue(silver_lines, silver_dates).select(*GOLD_COLUMNS), layer, name, partition_by=["order_date"])
        return
    if not touched_dates:
        return
    recomputed = daily_category_revenue(silver_lines.filter(partition_in("order_date", touched_dates)), silver_dates)
    store.replace_partitions(recomputed.select(*store.read(layer, name).columns), layer, name, touched_dates)
