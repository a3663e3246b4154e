"""Gold customer profiles: what each customer bought, when, and where they live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.plans.gold import exact_sum

PROFILE_TABLE = ("gold", "gold_customer_profile")


def latest_customers(customers: DataFrame) -> DataFrame:
    """City and sign-up date of each customer's latest registration; among equal dates the least city, NULLs last."""
    per_date = customers.groupBy("customer_id", "signup_date").agg(F.min("city").alias("city"))
    return per_date.groupBy("customer_id").agg(
        F.max_by("city", "signup_date").alias("city"), F.max("signup_date").alias("signup_date")
    )


def customer_profile(silver_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer known from silver order lines or from the customer export.

    Purchases are aggregated before the joins, so neither repeated customer
    rows nor a customer with very many lines multiplies or gathers rows. The
    favourite category is the one with the greatest revenue, ties to the least name.
    """
    lines = silver_lines.filter(F.col("customer_id").isNotNull())
    totals = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("line_items"),
        exact_sum("line_total").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    per_category = (
        lines.filter(F.col("category_name").isNotNull())
        .groupBy("customer_id", "category_name")
        .agg(exact_sum("line_total").alias("spent"))
    )
    favourite = per_category.groupBy("customer_id").agg(
        F.min_by("category_name", F.struct(-F.coalesce("spent", F.lit(0.0)), "category_name")).alias("top_category")
    )
    known = latest_customers(customers.filter(F.col("customer_id").isNotNull()))
    none = F.lit(0)
    return (
        totals.join(known, on="customer_id", how="full_outer")
        .join(favourite, on="customer_id", how="left")
        .select(
            "customer_id", "city", "signup_date",
            F.coalesce("orders", none).cast("bigint").alias("orders"),
            F.coalesce("line_items", none).cast("bigint").alias("line_items"),
            F.coalesce("revenue", none.cast("double")).alias("revenue"),
            "first_order_date", "last_order_date", "top_category",
        )
    )
