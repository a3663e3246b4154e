"""Operational reports over the raw and silver order lines and the dimension exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions import normalize_code, normalize_key_alnum, parse_date_iso, quarter_of, trim_text, weekday_name_upper
from lakestrata.operators.dedup import keep_first
from lakestrata.operators.joins import look_up
from lakestrata.operators.merge import key_conflicts
from lakestrata.operators.quality import defect_profile, expect_drop, load_report
from lakestrata.operators.ranking import global_rank
from lakestrata.plans.gold import CENTS, exact_sum
from lakestrata.plans.silver import ORDER_KEY, RAW_LINE_COLUMNS, parsed_numeric, reject_reason, version_order, week_rule


def load_history(raw_lines: DataFrame) -> DataFrame:
    """One row per load (landing file): arrival time, load number, lines and distinct orders."""
    loads = raw_lines.groupBy("landing_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
    )
    numbered = global_rank(loads, [F.col("landed_at").asc_nulls_last(), F.col("landing_file").asc_nulls_last()], "load_number", "row_number")
    return numbered.select("landing_file", "landed_at", "load_number", "rows", "orders")


def late_lines_by_file(raw_lines: DataFrame) -> DataFrame:
    """Per landing file: lines, lines arriving more than a day after their order date, the largest lag and late dates."""
    lag = F.datediff(F.to_date("landed_at"), parse_date_iso("dt", fail_on_error=False))
    late = lag > 1
    return (
        raw_lines.select("landing_file", "dt", lag.alias("lag"), late.alias("late"))
        .groupBy("landing_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("late").alias("late_lines"),
            F.max("lag").cast("int").alias("max_lag_days"),
            F.count_distinct(F.when(F.col("late"), F.col("dt"))).alias("late_dates"),
        )
    )


def calendar_duplicate_dates(silver_dates: DataFrame) -> DataFrame:
    """Calendar dates with more than one row, how many distinct variants they have and how many match the real calendar."""
    matches = (F.col("day_name") == weekday_name_upper(F.col("order_date"))) & (F.col("quarter") == quarter_of(F.col("order_date")))
    return (
        silver_dates.filter(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(F.struct("day_name", "quarter", "year", "week_of_year")).alias("variants"),
            F.count_if(matches).alias("calendar_match"),
        )
        .filter(F.col("raw_rows") > 1)
    )


def brand_code_collisions(brands_raw: DataFrame) -> DataFrame:
    """Cleaned brand codes held by several raw rows, with their distinct raw codes and names."""
    return (
        brands_raw.select(normalize_key_alnum("brand_code").alias("code"), F.col("brand_code").alias("raw_code"), trim_text("brand_name").alias("name"))
        .filter(F.col("code").isNotNull())
        .groupBy(F.col("code").alias("brand_code"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct("raw_code").alias("raw_codes"),
            F.count_distinct("name").alias("names"),
        )
        .filter(F.col("raw_rows") > 1)
    )


def lines_with_products(raw_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Raw order lines with a known product, carrying its cleaned brand and category codes.

    Spark broadcasts the product table while its size in bytes is small; beyond
    that it shuffles without sorting the lines, and hot products are spread over tasks.
    """
    dim = products.select("product_id", "brand_code", "category_code")
    lines = raw_lines.select("order_id", "item_seq", "product_id", "landing_file")
    return look_up(lines, dim, "product_id", how="inner").select(
        "order_id", "item_seq", "product_id", "landing_file", "brand_code", "category_code"
    )


def defect_counts(raw_lines: DataFrame) -> DataFrame:
    """Missing and unparseable values of the four numeric text columns, in one pass."""
    return defect_profile(raw_lines, parsed_numeric())


def order_items_load_report(raw_lines: DataFrame) -> DataFrame:
    """Rows read, rejected, kept, distinct kept keys and superseded rows of a silver load."""
    return load_report(raw_lines, reject_reason().isNotNull(), ORDER_KEY)


def merge_key_conflicts(raw_lines: DataFrame) -> DataFrame:
    """Order-line keys on several raw rows, with their version and file counts."""
    return key_conflicts(raw_lines, ORDER_KEY, RAW_LINE_COLUMNS, "landing_file")


def week_rule_drop(silver_dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the week rule as a dropping expectation: the kept rows and the rule's counts."""
    return expect_drop(silver_dates, "valid_week", week_rule())


def enrichment_gaps(silver_lines_flagged: DataFrame) -> DataFrame:
    """Silver lines with no product match, no brand name or no category name, with their share.

    ``silver_lines_flagged`` carries ``product_matched`` from the enrichment.
    """
    counts = silver_lines_flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("product_matched").isNull()).alias("product"),
        F.count_if(F.col("brand_name").isNull()).alias("brand"),
        F.count_if(F.col("category_name").isNull()).alias("category"),
    )
    stacked = counts.selectExpr("total", "stack(3, 'product', product, 'brand', brand, 'category', category) as (gap, rows)")
    return stacked.select(
        "gap",
        F.col("rows").cast("bigint").alias("rows"),
        F.when(F.col("total") > 0, F.col("rows") / F.col("total")).otherwise(F.lit(0.0)).cast("double").alias("share"),
    )


def daily_channel_revenue(silver_lines: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per order date and normalised sales channel.

    Channels are compared trimmed and lower-cased ('App' counts as 'app'), so
    the report shows the true channel mix behind the reader-side channel filter.
    """
    return silver_lines.groupBy("order_date", normalize_code("channel").alias("channel")).agg(
        exact_sum("line_total").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def revision_impact_by_file(parsed_lines: DataFrame) -> DataFrame:
    """Per landing file: how many lines revise a line an earlier load had already delivered, and by how much.

    Each load's own winner per key is taken first (a file's repeated lines
    count once); the winners of a key are then ordered by arrival, and a
    load's line revises the previous load's line for the same key.
    ``revenue_delta`` is the change in line total those revisions make.
    Only loads that revise something are listed.
    """
    kept = parsed_lines.filter(F.col("reject_reason").isNull())
    per_load = keep_first(kept, ORDER_KEY + ["landed_at", "landing_file"], version_order()[2:])
    w = Window.partitionBy(*ORDER_KEY).orderBy(F.col("landed_at").asc_nulls_first(), F.col("landing_file").asc_nulls_first())
    revised = per_load.select(
        "landing_file",
        F.try_subtract(F.col("line_total").try_cast(CENTS), F.lag(F.col("line_total").try_cast(CENTS)).over(w)).alias("delta"),
        F.lag("landing_file").over(w).isNotNull().alias("revises"),
    ).filter("revises")
    return revised.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("revised_lines"),
        F.try_sum("delta").cast("double").alias("revenue_delta"),
    )
