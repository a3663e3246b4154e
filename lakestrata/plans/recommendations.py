"""Products to recommend beside each other, from the orders that hold both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.operators.staging import stored


def bought_together(lines: DataFrame, partners: int = 5) -> DataFrame:
    """For every product, the ``partners`` products most closely tied to it by shared orders.

    ``similarity`` is the number of orders with both products over the number
    of orders with either; ties go to the least ``partner_id``. A product
    counts once per order, and lines without one are ignored. Pairs are only
    formed inside an order and are counted before anything else is joined, so
    a product on very many orders has one row per partner from there on.
    """
    baskets = stored(lines.select("order_id", "product_id").filter(F.col("product_id").isNotNull()).distinct())
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = baskets.toDF("order_id", "a").join(baskets.toDF("order_id", "b"), on="order_id").filter(F.col("a") < F.col("b"))
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders"))
    counted = shared.join(orders.toDF("a", "a_orders"), on="a").join(orders.toDF("b", "b_orders"), on="b")
    either = F.col("a_orders") + F.col("b_orders") - F.col("shared_orders")
    ways = F.array(*(F.struct(F.col(x).alias("product_id"), F.col(y).alias("partner_id")) for x, y in (("a", "b"), ("b", "a"))))
    tied = counted.select(F.inline(ways), "shared_orders", either.alias("either"))
    # 25 decimals tell apart any two shares of up to a million million orders, which doubles do not.
    exact = F.col("shared_orders").cast("decimal(12,0)") / F.col("either").cast("decimal(24,0)")
    order = Window.partitionBy("product_id").orderBy(exact.desc(), "partner_id")
    return tied.withColumn("partner_rank", F.row_number().over(order)).filter(F.col("partner_rank") <= partners).select(
        "product_id", "partner_rank", "partner_id", "shared_orders", (F.col("shared_orders") / F.col("either")).alias("similarity")
    )
