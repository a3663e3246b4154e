"""The simple order export: bronze appends, the cleaned silver orders and revenue reports.

Clean orders keep one row per ``order_id`` (latest ``order_time``, then
largest amount, then least status, then least customer id, NULLs last) and
*then* drop rows whose
amount is not positive, so an order whose latest row is not positive
disappears even if an older row was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.dedup import descending_time, least_row, nulls_last_key
from lakestrata.operators.merge import update_delete_where
from lakestrata.operators.ranking import global_rank
from lakestrata.plans.gold import AMOUNT, exact_sum

ORDER_COLUMNS = ["order_id", "customer_id", "amount", "status", "order_time"]
BRONZE_ORDERS = ("bronze", "bronze_orders")
SILVER_ORDERS = ("silver", "silver_orders")
DAILY_SALES = ("gold", "daily_sales")


def append_order_batch(store, batch: DataFrame) -> None:
    """Append one batch of the raw order export to the bronze orders table, unchanged."""
    store.append(batch.select(*ORDER_COLUMNS), *BRONZE_ORDERS)


def clean_orders(raw: DataFrame) -> DataFrame:
    """One row per order id, then only positive amounts (a NULL amount is dropped).

    The latest row per order is chosen by an aggregate, so an order id on a
    great many rows (or the NULL id) never gathers into one task.
    """
    order_key = nulls_last_key(descending_time("order_time"), -F.col("amount"), F.col("status"), F.col("customer_id"))
    latest = least_row(raw.select(*ORDER_COLUMNS), ["order_id"], order_key)
    return latest.filter(F.col("amount") > 0)


def daily_sales(orders: DataFrame) -> DataFrame:
    """Revenue per calendar day of ``order_time`` (no time-zone shift)."""
    return orders.groupBy(F.to_date("order_time").alias("order_date")).agg(exact_sum("amount", AMOUNT).alias("revenue"))


def completed_revenue(orders: DataFrame, status: str = "completed") -> DataFrame:
    """Sum of amounts per customer over orders whose status is exactly ``status``."""
    return orders.filter(F.col("status") == F.lit(status)).groupBy("customer_id").agg(exact_sum("amount", AMOUNT).alias("revenue"))


def ranked_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per customer with its rank (ties share), highest first, ranked without a single-task window."""
    per_customer = orders.groupBy("customer_id").agg(exact_sum("amount", AMOUNT).alias("revenue"))
    order = [F.col("revenue").desc_nulls_last()]
    return global_rank(per_customer, order, "revenue_rank").select("customer_id", "revenue", "revenue_rank").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()
    )


def cancel_and_refund(orders: DataFrame) -> DataFrame:
    """Delete cancelled orders and zero the amount of refunded ones; other statuses stay as they are."""
    return update_delete_where(
        orders,
        delete_when=F.col("status") == F.lit("cancelled"),
        updates={"amount": (F.col("status") == F.lit("refunded"), F.lit(0.0))},
    )
