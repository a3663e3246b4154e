"""Customer retention by the week of the first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.staging import stored
from lakestrata.plans.gold import exact_sum


def retention_cohorts(silver_lines: DataFrame) -> DataFrame:
    """For the customers whose first order fell in a week: who ordered in each later week, and for how much.

    Weeks start on Monday and run up to the last one in ``silver_lines``, also those in which nobody of a
    cohort ordered. Lines are summed up per customer, week and order before the customers' first weeks are
    joined to them; adaptive execution splits a customer with very many orders.
    """
    known = silver_lines.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    week = F.trunc("order_date", "week").alias("week")
    orders = stored(known.groupBy("customer_id", week, "order_id").agg(exact_sum("line_total").alias("spent")))
    first = orders.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    active = orders.join(first, on="customer_id").groupBy("cohort_week", "week").agg(
        F.count_distinct("customer_id").alias("active_customers"), F.count_distinct("order_id").alias("orders"), exact_sum("spent").alias("revenue")
    )
    # One row per week from here on.
    last = orders.agg(F.max("week").alias("last_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size")).join(F.broadcast(last))
    weeks = sizes.withColumn("weeks_after", F.explode(F.sequence(F.lit(0), F.floor(F.datediff("last_week", "cohort_week") / 7).cast("int"))))
    weeks = weeks.withColumn("week", F.date_add("cohort_week", F.col("weeks_after") * 7))
    none = F.lit(0).cast("bigint")
    customers = F.coalesce("active_customers", none)
    return weeks.join(active, on=["cohort_week", "week"], how="left").select(
        "cohort_week", "weeks_after", "cohort_size", customers.alias("active_customers"), F.coalesce("orders", none).alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), (customers / F.col("cohort_size")).alias("retention"),
    )
