"""Reader-facing views with row filters and column masks.

Admins see stored data unchanged. Other readers get filters first, on the
unmasked values, then masks. Policies never apply inside refresh jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.operators.policies import (
    column_mask,
    register_sql_function,
    row_filter,
    tag_columns,
    tag_mask,
    tag_row_filter,
)

HIDDEN_CHANNEL = "app"
CUSTOMER_MASK = "***MASKED***"
PHONE_TAG = "class.phone_number"
PHONE_MASK = "***"
SENSITIVITY_TAG = "sensitivity"
RESTRICTED_CATEGORY = "Electronics"


def channel_visible() -> Column:
    """Non-admin readers see lines whose channel is not exactly 'app'; a NULL channel is hidden."""
    return F.col("channel") != F.lit(HIDDEN_CHANNEL)


def order_lines_for_reader(lines: DataFrame, is_admin: bool, mask_customer: bool = True) -> DataFrame:
    """Order lines as a reader sees them: channel filter first, then the customer-id mask."""
    visible = row_filter(lines, channel_visible(), is_admin)
    return column_mask(visible, "customer_id", CUSTOMER_MASK, is_admin) if mask_customer else visible


def tag_phone_columns(df: DataFrame, columns=("phone",)) -> DataFrame:
    return tag_columns(df, {c: [PHONE_TAG] for c in columns})


def mask_phones(df: DataFrame, is_admin: bool) -> DataFrame:
    """Mask every column tagged as a phone number, whatever the table."""
    return tag_mask(df, PHONE_TAG, PHONE_MASK, is_admin)


def tag_sensitive_category(df: DataFrame, column: str = "category_name") -> DataFrame:
    return tag_columns(df, {column: [SENSITIVITY_TAG]})


def hide_restricted_category(df: DataFrame, is_admin: bool) -> DataFrame:
    """Hide rows of the restricted category in every column tagged as sensitive; NULL is hidden too."""
    return tag_row_filter(df, SENSITIVITY_TAG, lambda c: c != F.lit(RESTRICTED_CATEGORY), is_admin)


def register_policy_functions(spark: SparkSession) -> None:
    """SQL forms of the policies, for readers that query with SQL text."""
    register_sql_function(spark, "channel_visible", "channel STRING, is_admin BOOLEAN", "BOOLEAN", f"is_admin OR channel != '{HIDDEN_CHANNEL}'")
    register_sql_function(
        spark, "mask_customer", "customer_id STRING, is_admin BOOLEAN", "STRING",
        f"CASE WHEN is_admin THEN customer_id ELSE '{CUSTOMER_MASK}' END",
    )
    register_sql_function(
        spark, "mask_phone", "phone STRING, is_admin BOOLEAN", "STRING", f"CASE WHEN is_admin THEN phone ELSE '{PHONE_MASK}' END"
    )
    register_sql_function(
        spark, "category_visible", "category STRING, is_admin BOOLEAN", "BOOLEAN", f"is_admin OR category != '{RESTRICTED_CATEGORY}'"
    )


def exposure_report(lines: DataFrame, customers: DataFrame, gold: DataFrame) -> DataFrame:
    """Per protected table and reader: stored rows, visible rows and visible rows that show a protected value.

    The tables are read through the policies' SQL functions, once for both
    readers. For readers who are not admins, any exposed row is a gap in the policies.
    """
    register_policy_functions(lines.sparkSession)
    unmasked = "{0} IS NOT NULL AND {0} != '{1}'"
    # Per table: its rows, which of them a reader sees, and when a row it sees shows a protected value.
    policies = {
        "order_items": (
            lines, "channel_visible(channel, {admin})",
            f"channel <=> '{HIDDEN_CHANNEL}' OR (" + unmasked.format("mask_customer(customer_id, {admin})", CUSTOMER_MASK) + ")",
        ),
        "customers": (customers, "true", unmasked.format("mask_phone(phone, {admin})", PHONE_MASK)),
        "gold": (gold, "category_visible(category_name, {admin})", f"category_name <=> '{RESTRICTED_CATEGORY}'"),
    }
    reports = []
    for table, (rows, visible, exposed) in policies.items():
        flags = rows.selectExpr(
            *[f"{text.format(admin=admin)} AS {name}_{reader}"
              for reader, admin in (("admin", "true"), ("other", "false"))
              for name, text in (("visible", visible), ("exposed", exposed))]
        )
        counts = flags.selectExpr(
            "count(*) AS total",
            *[f"count_if(visible_{r}) AS v_{r}" for r in ("admin", "other")],
            *[f"count_if(visible_{r} AND exposed_{r}) AS e_{r}" for r in ("admin", "other")],
        )
        reports.append(counts.selectExpr(
            f"'{table}' AS table_name",
            "stack(2, 'admin', total, v_admin, e_admin, 'other', total, v_other, e_other) AS (reader, total_rows, visible_rows, exposed_rows)",
        ))
    return reports[0].union(reports[1]).union(reports[2])
