"""How many orders and customers each category reaches, over any span of days.

Daily counts of distinct orders cannot be added up: an order or customer seen on
two days, or in two categories, would count twice. So one table keeps, for each
day and category, sketches of the order ids and customer ids. Sketches can be
merged, so any span and any choice of categories is answered from this small
table, without reading order lines again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.approx import DISTINCT_LOG2_SIZE

DAILY_REACH = ("gold", "daily_category_reach")


def daily_reach(silver_lines: DataFrame) -> DataFrame:
    """Per order date and category, NULLs included: the number of lines and sketches of the distinct orders and customers."""
    size = F.lit(DISTINCT_LOG2_SIZE)
    return silver_lines.groupBy("order_date", "category_name").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.hll_sketch_agg("order_id", size).alias("orders"),
        F.hll_sketch_agg("customer_id", size).alias("customers"),
    )


def reach(daily: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Lines, distinct orders and distinct customers of the stored daily figures, grouped by any of their attributes.

    Distinct counts have a standard error below 1 %, and are exact while there are few. Filter ``daily``
    to choose days and categories.
    """
    def distinct(sketch: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("bigint").alias(sketch)

    return daily.groupBy(*by).agg(F.sum("line_items").cast("bigint").alias("line_items"), distinct("orders"), distinct("customers"))


def category_reach(daily: DataFrame) -> DataFrame:
    """``reach`` of each category, and of all together, per week from Monday, per month and over the whole time.

    Lines without an order date count only over the whole time.
    """
    def span(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("span"), start.cast("date").alias("span_start"))

    spans = F.array(span("all", F.lit(None)), span("week", F.trunc("order_date", "week")), span("month", F.trunc("order_date", "month")))
    spread = daily.select("*", F.inline(spans)).filter((F.col("span") == "all") | F.col("order_date").isNotNull())
    both = spread.drop("order_date").withColumn("all_categories", F.explode(F.array(F.lit(False), F.lit(True))))
    both = both.withColumn("category_name", F.when(~F.col("all_categories"), F.col("category_name")))
    return reach(both, ["span", "span_start", "all_categories", "category_name"])
