"""Ready-to-run jobs over an export folder.

Each job takes ``(spark, export_dir)``, where ``export_dir`` holds the raw
exports as ``{table}.parquet``, and returns its result as a DataFrame. Jobs
that store tables write them into a fresh table store under the session's
shared checkpoint folder and return what they read back, so the stored form
is what callers see.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions import ntz_literal
from lakestrata.operators.approx import approx_distinct_by, approx_quantiles_by
from lakestrata.operators.joins import referenced_rows
from lakestrata.operators.policies import column_mask
from lakestrata.operators.quality import expect_warn
from lakestrata.operators.staging import stored
from lakestrata.plans import access, audit, catalogue, cohorts, customers, gold, levels, orders, reach, recommendations, recovery, reports, silver, taxi, withdrawal
from lakestrata.session import scratch_dir
from lakestrata.sources.exports import read_export, write_header_csv
from lakestrata.sources.tables import TableStore

# Up to when the loads count as earlier ones where a job tells earlier from later loads.
EARLIER_LOADS = dt.datetime(2025, 10, 1)
RAW_LINE_OUTPUT = [
    "order_id", "item_seq", "dt", "customer_id", "product_id", "quantity", "unit_price", "discount_pct", "tax_amount",
    "channel", "landing_file", "landed_at",
]


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A table store of its own for one run, under the shared checkpoint folder."""
    return TableStore(spark, scratch_dir(spark, label), env=f"{label}_{uuid.uuid4().hex[:8]}")


def raw_table(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """One raw export table of the folder, in its declared columns."""
    return read_export(spark, export_dir, table)


def silver_dimensions(spark: SparkSession, export_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Silver products, brands and categories built from the folder's exports."""
    return (
        silver.silver_products(raw_table(spark, export_dir, "products_raw")),
        silver.silver_brands(raw_table(spark, export_dir, "brands_raw")),
        silver.silver_category(raw_table(spark, export_dir, "categories_raw")),
    )


def silver_lines(spark: SparkSession, export_dir: str, raw: DataFrame | None = None, with_match_flag: bool = False) -> DataFrame:
    """Silver order lines from the folder's order lines (or from ``raw``), without storing them."""
    raw = raw_table(spark, export_dir, "order_items_raw") if raw is None else raw
    return silver.silver_order_lines(raw, *silver_dimensions(spark, export_dir), with_match_flag=with_match_flag)


def gold_table(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily category revenue from the folder's exports, without storing it."""
    dates = silver.silver_date(raw_table(spark, export_dir, "dates_raw"))
    raw = raw_table(spark, export_dir, "order_items_raw")
    return gold.daily_category_revenue(silver_lines(spark, export_dir, raw), dates, counted_in=raw).select(*gold.GOLD_COLUMNS)


def middle_load_time(raw_lines: DataFrame) -> dt.datetime:
    """Arrival time of the middle load (by arrival), a natural cut-off between earlier and later loads."""
    times = [r[0] for r in raw_lines.groupBy("landing_file").agg(F.min("landed_at").alias("t")).orderBy("t", "landing_file").select("t").collect()]
    return times[(len(times) - 1) // 2]


def _change_time_range(changes: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    row = changes.agg(F.min("changed_at").alias("lo"), F.max("changed_at").alias("hi")).first()
    return row["lo"], row["hi"]


# -- silver dimensions ---------------------------------------------------------
def silver_brands(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "silver_brands")
    store.overwrite(silver.silver_brands(raw_table(spark, export_dir, "brands_raw")), "silver", "silver_brands")
    return store.read("silver", "silver_brands")


def silver_category(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "silver_category")
    store.overwrite(silver.silver_category(raw_table(spark, export_dir, "categories_raw")), "silver", "silver_category")
    return store.read("silver", "silver_category")


def silver_date(spark: SparkSession, export_dir: str) -> DataFrame:
    """Typed calendar; warns with the number of impossible weeks, then stores every row."""
    store = new_store(spark, "silver_date")
    dates = silver.silver_date(raw_table(spark, export_dir, "dates_raw"))
    store.overwrite(dates, "silver", "silver_date")
    dates = store.read("silver", "silver_date")
    expect_warn(dates, "valid_week", silver.week_rule())
    return dates


def silver_products(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "silver_products")
    store.overwrite(silver.silver_products(raw_table(spark, export_dir, "products_raw")), "silver", "silver_products")
    return store.read("silver", "silver_products")


def silver_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "silver_customers")
    store.overwrite(silver.silver_customers(raw_table(spark, export_dir, "customers_raw")), "silver", "silver_customers")
    return store.read("silver", "silver_customers")


# -- silver order lines --------------------------------------------------------
def silver_order_items_upsert(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse, reject, price, enrich and upsert the order lines in two loads; print each load's rejects.

    The loads that arrived by the middle load create the silver table; the
    later loads are merged into it by ``(order_id, item_seq)``.
    """
    raw = raw_table(spark, export_dir, "order_items_raw")
    cutoff = middle_load_time(raw)
    dims = silver_dimensions(spark, export_dir)
    store = new_store(spark, "silver_order_items")
    for part in (raw.filter(F.col("landed_at") <= ntz_literal(cutoff)), raw.filter(~(F.col("landed_at") <= ntz_literal(cutoff)))):
        load = Observation("order_items_load")
        silver.upsert_silver_lines(store, silver.silver_order_lines(part, *dims, observation=load))
        counts = load.get
        if counts.get("rejected_rows"):
            print(f"WARNING: rejected {counts['rejected_rows']}/{counts['bronze_rows']} order lines with unparseable numbers or no key")
    return store.read(*silver.SILVER_LINES_TABLE).select(*silver.SILVER_LINE_COLUMNS)


def order_items_load_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """One-row load report; prints a warning when rows are rejected."""
    report = reports.order_items_load_report(raw_table(spark, export_dir, "order_items_raw"))
    row = report.first()
    if row["rejected_rows"]:
        print(f"WARNING: rejected {row['rejected_rows']}/{row['bronze_rows']} order lines")
    return spark.createDataFrame([row], report.schema)


def order_items_quarantine(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "quarantine")
    store.overwrite(silver.quarantine(raw_table(spark, export_dir, "order_items_raw")), "silver", "order_items_quarantine")
    return store.read("silver", "order_items_quarantine")


def snapshot_as_of(spark: SparkSession, export_dir: str, cutoff: dt.datetime = EARLIER_LOADS) -> DataFrame:
    """Silver order lines as they stood after the loads that arrived by ``cutoff``."""
    raw = raw_table(spark, export_dir, "order_items_raw")
    return silver_lines(spark, export_dir, raw.filter(F.col("landed_at") <= ntz_literal(cutoff)))


def enrichment_gaps(spark: SparkSession, export_dir: str) -> DataFrame:
    return reports.enrichment_gaps(silver_lines(spark, export_dir, with_match_flag=True))


def merge_key_conflicts(spark: SparkSession, export_dir: str) -> DataFrame:
    return reports.merge_key_conflicts(raw_table(spark, export_dir, "order_items_raw"))


def order_items_defect_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    return reports.defect_counts(raw_table(spark, export_dir, "order_items_raw"))


def load_history(spark: SparkSession, export_dir: str) -> DataFrame:
    return reports.load_history(raw_table(spark, export_dir, "order_items_raw"))


def late_lines_by_file(spark: SparkSession, export_dir: str) -> DataFrame:
    return reports.late_lines_by_file(raw_table(spark, export_dir, "order_items_raw"))


def order_lines_with_products(spark: SparkSession, export_dir: str) -> DataFrame:
    products = silver.silver_products(raw_table(spark, export_dir, "products_raw"))
    return reports.lines_with_products(raw_table(spark, export_dir, "order_items_raw"), products)


def week_rule_drop(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store only calendar rows passing the week rule and return the rule's counts."""
    store = new_store(spark, "week_rule")
    kept, stats = reports.week_rule_drop(silver.silver_date(raw_table(spark, export_dir, "dates_raw")))
    store.overwrite(kept, "silver", "silver_date_valid_weeks")
    return stats


def calendar_duplicate_dates(spark: SparkSession, export_dir: str) -> DataFrame:
    return reports.calendar_duplicate_dates(silver.silver_date(raw_table(spark, export_dir, "dates_raw")))


def brand_code_collisions(spark: SparkSession, export_dir: str) -> DataFrame:
    return reports.brand_code_collisions(raw_table(spark, export_dir, "brands_raw"))


def customer_import_filter(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store the customers referenced by any order line, export them as header CSV, and report kept and total rows."""
    registered = raw_table(spark, export_dir, "customers_raw")
    store = new_store(spark, "customer_import")
    store.overwrite(referenced_rows(registered, raw_table(spark, export_dir, "order_items_raw"), "customer_id"), "silver", "known_customers")
    kept = store.read("silver", "known_customers")
    write_header_csv(kept, scratch_dir(spark, "customer_import") + "/customers.csv")
    print(f"kept {kept.count()} of {registered.count()} customer rows")
    return kept


def revision_impact_by_file(spark: SparkSession, export_dir: str) -> DataFrame:
    """Lines each load revises from earlier loads, and the revenue change they make."""
    raw = raw_table(spark, export_dir, "order_items_raw")
    return reports.revision_impact_by_file(silver.parse_order_lines(silver.keyed_lines(raw)))


def daily_channel_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return reports.daily_channel_revenue(silver.unenriched_lines(raw_table(spark, export_dir, "order_items_raw")))


# -- gold ------------------------------------------------------------------------
def gold_daily_category_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    """Recompute gold and replace the stored table with it."""
    store = new_store(spark, "gold")
    store.overwrite(gold_table(spark, export_dir), *gold.GOLD_TABLE, partition_by=["order_date"])
    return store.read(*gold.GOLD_TABLE).select(*gold.GOLD_COLUMNS)


def category_revenue_totals(spark: SparkSession, export_dir: str) -> DataFrame:
    return gold.category_totals(gold_table(spark, export_dir))


def gold_refresh_touched_days(spark: SparkSession, export_dir: str, previous_refresh: dt.datetime = EARLIER_LOADS) -> DataFrame:
    """Refresh gold for the days touched by loads after ``previous_refresh``.

    The run first builds silver and gold from the earlier loads, then merges
    the later loads into silver and recomputes only the order dates they
    touch, also those that a corrected line has left. Returns the stored gold rows of these days.
    """
    raw = raw_table(spark, export_dir, "order_items_raw")
    dims = silver_dimensions(spark, export_dir)
    dates = silver.silver_date(raw_table(spark, export_dir, "dates_raw"))
    store = new_store(spark, "gold_touched")
    before = F.col("landed_at") <= ntz_literal(previous_refresh)
    earlier, later = raw.filter(before), raw.filter(~before)
    silver.upsert_silver_lines(store, silver.silver_order_lines(earlier, *dims))
    gold.refresh_gold(store, store.read(*silver.SILVER_LINES_TABLE), dates)
    landed = [r[0] for r in silver.kept_lines(silver.parse_order_lines(later)).select("order_date").distinct().collect()]
    rewritten = silver.upsert_silver_lines(store, silver.silver_order_lines(later, *dims))
    touched = list({*landed, *rewritten})
    gold.refresh_gold(store, store.read(*silver.SILVER_LINES_TABLE), dates, touched)
    return store.read(*gold.GOLD_TABLE).filter(silver.partition_in("order_date", touched)).select(*gold.GOLD_COLUMNS)


def approx_daily_distinct_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    lines = silver.unenriched_lines(raw_table(spark, export_dir, "order_items_raw"))
    return approx_distinct_by(lines, ["order_date"], "order_id", "approx_orders", "lines")


def approx_line_total_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    return approx_quantiles_by(silver_lines(spark, export_dir), ["category_name"], "line_total", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "lines")


def gold_customer_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store silver order lines, then replace the customer profile table with one built from them."""
    store = new_store(spark, "customer_profile")
    store.overwrite(silver_lines(spark, export_dir), *silver.SILVER_LINES_TABLE, partition_by=["order_date"])
    profile = customers.customer_profile(store.read(*silver.SILVER_LINES_TABLE), raw_table(spark, export_dir, "customers_raw"))
    store.overwrite(profile, *customers.PROFILE_TABLE)
    return store.read(*customers.PROFILE_TABLE)


def withdraw_landing_files(spark: SparkSession, export_dir: str, name_ending: str = "_corrections.csv") -> DataFrame:
    """Build bronze, silver and gold from all loads, withdraw the files with the given name ending and return gold."""
    store = new_store(spark, "withdrawal")
    raw = raw_table(spark, export_dir, "order_items_raw")
    dims = silver_dimensions(spark, export_dir)
    dates = silver.silver_date(raw_table(spark, export_dir, "dates_raw"))
    withdrawal.append_landed_lines(store, raw)
    silver.upsert_silver_lines(store, silver.silver_order_lines(store.read(*withdrawal.BRONZE_LINES), *dims))
    gold.refresh_gold(store, store.read(*silver.SILVER_LINES_TABLE), dates)
    files = raw.select("landing_file").filter(F.col("landing_file").endswith(name_ending)).distinct()
    withdrawal.withdraw_files(store, files, dims, dates)
    return store.read(*gold.GOLD_TABLE).select(*gold.GOLD_COLUMNS)


def rejected_lines_recovery(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build silver, quarantine and gold, then recover the lines whose quantity is a word; returns silver with the recovered lines marked."""
    store = new_store(spark, "recovery")
    raw = raw_table(spark, export_dir, "order_items_raw")
    dims = silver_dimensions(spark, export_dir)
    dates = silver.silver_date(raw_table(spark, export_dir, "dates_raw"))
    silver.upsert_silver_lines(store, silver.silver_order_lines(raw, *dims))
    store.overwrite(silver.quarantine(raw), *recovery.QUARANTINE)
    gold.refresh_gold(store, store.read(*silver.SILVER_LINES_TABLE), dates)
    repaired, remaining = recovery.recover_lines(store, raw, dims, dates)
    print(f"repaired {repaired} rejected order lines, {remaining} remain")
    return recovery.silver_with_recovered(store)


def category_reach(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store daily figures per category, then answer weeks, months and the whole time from them."""
    store = new_store(spark, "category_reach")
    store.overwrite(reach.daily_reach(silver_lines(spark, export_dir)), *reach.DAILY_REACH)
    return reach.category_reach(store.read(*reach.DAILY_REACH))


def customer_retention_cohorts(spark: SparkSession, export_dir: str) -> DataFrame:
    return cohorts.retention_cohorts(silver.unenriched_lines(raw_table(spark, export_dir, "order_items_raw")))


def revenue_level_shifts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Days on which a category's daily revenue moved to a new level, from stored silver lines."""
    store = new_store(spark, "revenue_levels")
    store.overwrite(silver_lines(spark, export_dir), *silver.SILVER_LINES_TABLE, partition_by=["order_date"])
    return levels.revenue_level_shifts(store.read(*silver.SILVER_LINES_TABLE))


# -- reader views ------------------------------------------------------------------
def channel_row_filter(spark: SparkSession, export_dir: str, is_admin: bool = False) -> DataFrame:
    lines = raw_table(spark, export_dir, "order_items_raw").select(*RAW_LINE_OUTPUT)
    return access.order_lines_for_reader(lines, is_admin, mask_customer=False)


def customer_id_mask(spark: SparkSession, export_dir: str, is_admin: bool = False) -> DataFrame:
    lines = raw_table(spark, export_dir, "order_items_raw").select("order_id", "item_seq", "customer_id", "product_id", "channel", "landing_file")
    return column_mask(lines, "customer_id", access.CUSTOMER_MASK, is_admin)


def phone_tag_mask(spark: SparkSession, export_dir: str, is_admin: bool = False) -> DataFrame:
    return access.mask_phones(access.tag_phone_columns(raw_table(spark, export_dir, "customers_raw")), is_admin)


def category_tag_row_filter(spark: SparkSession, export_dir: str, is_admin: bool = False) -> DataFrame:
    return access.hide_restricted_category(access.tag_sensitive_category(gold_table(spark, export_dir)), is_admin)


def policy_exposure_report(spark: SparkSession, export_dir: str) -> DataFrame:
    return access.exposure_report(
        raw_table(spark, export_dir, "order_items_raw"), raw_table(spark, export_dir, "customers_raw"), gold_table(spark, export_dir)
    )


# -- simple orders -------------------------------------------------------------------
def clean_orders_table(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cleaned simple orders from the folder's export, without storing them."""
    return orders.clean_orders(raw_table(spark, export_dir, "shop_orders_raw"))


def clean_shop_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "clean_orders")
    store.overwrite(clean_orders_table(spark, export_dir), *orders.SILVER_ORDERS)
    return store.read(*orders.SILVER_ORDERS)


def daily_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "daily_sales")
    store.overwrite(orders.daily_sales(clean_orders_table(spark, export_dir)), *orders.DAILY_SALES)
    return store.read(*orders.DAILY_SALES)


def completed_customer_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return orders.completed_revenue(clean_orders_table(spark, export_dir))


def ranked_customer_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return orders.ranked_revenue(clean_orders_table(spark, export_dir))


def update_delete_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store clean orders, then delete cancelled and zero refunded orders in place."""
    store = new_store(spark, "orders_update")
    store.overwrite(clean_orders_table(spark, export_dir), *orders.SILVER_ORDERS)
    store.rewrite(*orders.SILVER_ORDERS, orders.cancel_and_refund)
    return store.read(*orders.SILVER_ORDERS)


# -- recommendations --------------------------------------------------------------------
def products_bought_together(spark: SparkSession, export_dir: str) -> DataFrame:
    """The five products most closely tied to each product by shared orders."""
    return recommendations.bought_together(silver.unenriched_lines(raw_table(spark, export_dir, "order_items_raw")))


# -- taxi -------------------------------------------------------------------------------
def taxi_trips_copy(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "taxi_copy")
    taxi.copy_trips(store, raw_table(spark, export_dir, "taxi_trips"))
    return store.read(*taxi.TRIPS_COPY)


def taxi_zone_fares(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "taxi_zones")
    taxi.copy_trips(store, raw_table(spark, export_dir, "taxi_trips"))
    store.overwrite(taxi.zone_fares(store.read(*taxi.TRIPS_COPY)), *taxi.ZONE_FARES)
    return store.read(*taxi.ZONE_FARES)


def taxi_peak_trips(spark: SparkSession, export_dir: str) -> DataFrame:
    return taxi.peak_trips(raw_table(spark, export_dir, "taxi_trips"))


def taxi_preview(spark: SparkSession, export_dir: str) -> DataFrame:
    """Copy the trips into a fresh namespace, open it and show the five least trips.

    The session's previous default namespace is restored afterwards.
    """
    store = new_store(spark, "taxi_preview")
    store.overwrite(raw_table(spark, export_dir, "taxi_trips"), "bronze", "trips")
    previous = spark.catalog.currentCatalog(), spark.catalog.currentDatabase()
    try:
        return taxi.main(["--catalog", "spark_catalog", "--schema", f"{store.env}_bronze"], spark=spark)
    finally:
        # The preview is already resolved; give the caller's session its own default back.
        taxi.open_namespace(spark, *previous)


# -- audit ---------------------------------------------------------------------------------
def recent_audit_events(spark: SparkSession, export_dir: str, as_of: dt.datetime | None = None, window_minutes: int = 15) -> DataFrame:
    """Audit events of the last ``window_minutes`` before ``as_of`` (default: the latest receipt time)."""
    log = raw_table(spark, export_dir, "audit_log")
    as_of = log.agg(F.max("received_at")).first()[0] if as_of is None else as_of
    return audit.recent_events(log, as_of, dt.timedelta(minutes=window_minutes))


# -- catalogue change feed -------------------------------------------------------------------
def cdc_apply_price_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "price_state")
    return catalogue.upsert_price_state(store, raw_table(spark, export_dir, "price_changes"))


def price_state_as_of(spark: SparkSession, export_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Catalogue state at ``as_of`` (default: halfway through the feed's time range)."""
    changes = raw_table(spark, export_dir, "price_changes")
    if as_of is None:
        lo, hi = _change_time_range(changes)
        as_of = lo + (hi - lo) / 2
    return catalogue.prices_as_of(changes, as_of)


def order_lines_at_list_price(spark: SparkSession, export_dir: str) -> DataFrame:
    """Order lines with the catalogue price valid on their order day."""
    lines = silver.unenriched_lines(raw_table(spark, export_dir, "order_items_raw"))
    priced = stored(lines.select("order_id", "item_seq", "product_id", "order_date", "unit_price"))
    return catalogue.lines_at_list_price(priced, raw_table(spark, export_dir, "price_changes"))


def price_snapshot_diff(spark: SparkSession, export_dir: str, t1: dt.datetime | None = None, t2: dt.datetime | None = None) -> DataFrame:
    """Changes between the catalogue at ``t1`` and at ``t2`` (default: a third and two thirds through the feed)."""
    changes = raw_table(spark, export_dir, "price_changes")
    if t1 is None or t2 is None:
        lo, hi = _change_time_range(changes)
        t1, t2 = lo + (hi - lo) / 3, lo + 2 * (hi - lo) / 3
    return catalogue.price_diff(catalogue.prices_as_of(changes, t1), catalogue.prices_as_of(changes, t2))


def product_price_history_scd2(spark: SparkSession, export_dir: str) -> DataFrame:
    store = new_store(spark, "price_history")
    store.overwrite(catalogue.price_history(raw_table(spark, export_dir, "price_changes")), *catalogue.HISTORY_TABLE)
    return store.read(*catalogue.HISTORY_TABLE)
