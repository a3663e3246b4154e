"""The product catalogue's change feed: current state, state as of a time, diffs and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.operators.changes import apply_changes, latest_change, scd2_history, snapshot_diff, state_as_of

KEY, SEQ, OP, TIME = "product_id", "seq", "op", "changed_at"
VALUES = ["list_price", "brand_code"]
STATE_COLUMNS = [KEY, "list_price", "brand_code", SEQ, TIME]
CHANGES_TABLE = ("silver", "price_latest_change")
# The number of hash buckets of the stored state; a batch rewrites only the buckets it touches.
BUCKETS_TABLE = ("silver", "price_latest_change_buckets")
# There are as many buckets as keep each below so many products, 64 at least.
LEAST_BUCKETS, BUCKET_ROWS = 64, 200_000
HISTORY_TABLE = ("silver", "price_history")


def current_prices(changes: DataFrame) -> DataFrame:
    """Price and brand of every live product: its latest change, unless that is a DELETE."""
    return apply_changes(changes, KEY, SEQ, OP, VALUES, [TIME]).select(*STATE_COLUMNS)


def prices_as_of(changes: DataFrame, as_of) -> DataFrame:
    """The catalogue state from changes made at or before ``as_of``."""
    return state_as_of(changes, TIME, as_of, KEY, SEQ, OP, VALUES, [TIME]).select(*STATE_COLUMNS)


def price_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserts, updates and deletes between two catalogue snapshots."""
    return snapshot_diff(old, new, KEY, VALUES).select(
        KEY, "change_type", "old_list_price", "new_list_price", "old_brand_code", "new_brand_code"
    )


def price_history(changes: DataFrame) -> DataFrame:
    """Every version of each product's price and brand with its validity span."""
    return scd2_history(changes, KEY, SEQ, OP, TIME, VALUES)


def state_bucket(buckets: int) -> Column:
    """Hash bucket of a product id; the stored state is partitioned by it."""
    return F.pmod(F.xxhash64(F.col(KEY)), F.lit(buckets)).cast("int").alias("bucket")


def _store_state(store, latest: DataFrame, products: int, bucket_rows: int) -> None:
    """Write the whole state into as many buckets as its number of products asks for."""
    buckets = LEAST_BUCKETS
    while products > buckets * bucket_rows:
        buckets *= 2
    store.overwrite(latest.select(KEY, OP, *VALUES, SEQ, TIME, state_bucket(buckets)), *CHANGES_TABLE, partition_by=["bucket"])
    store.overwrite(store.spark.createDataFrame([(buckets,)], "buckets int"), *BUCKETS_TABLE)


def upsert_price_state(store, changes: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Fold a batch of changes into the stored latest-change table and return the live state.

    The stored table keeps each product's latest change, DELETEs included, so
    a late, older change can never resurrect a deleted product. It is
    partitioned by a hash bucket of the product id: a batch is staged once and
    only the buckets its products fall in are rewritten. When the products
    outgrow their buckets, the table is rewritten once into twice as many or
    more. Applying the same batch twice changes nothing.
    """
    layer, name = CHANGES_TABLE
    cols = [OP, *VALUES, SEQ, TIME]
    staged = store.stage(latest_change(changes, KEY, SEQ, cols).select(KEY, *cols), layer, f"{name}_incoming")
    if not store.exists(*BUCKETS_TABLE):
        _store_state(store, staged, staged.count(), bucket_rows)
    else:
        buckets = store.read(*BUCKETS_TABLE).first()["buckets"]
        staged = staged.withColumn("bucket", state_bucket(buckets))
        touched = [r[0] for r in staged.select("bucket").distinct().collect()]
        current = store.read(layer, name)
        affected = current.filter(F.col("bucket").isin(touched))
        merged = latest_change(affected.unionByName(staged.select(*current.columns)), KEY, SEQ, [*cols, "bucket"])
        store.replace_partitions(merged.select(*current.columns), layer, name, touched)
        products = store.read(layer, name).count()
        if products > buckets * bucket_rows:
            _store_state(store, store.read(layer, name), products, bucket_rows)
    return store.read(layer, name).filter(F.col(OP) != F.lit("DELETE")).select(*STATE_COLUMNS)


def lines_at_list_price(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order line beside the catalogue price and brand valid at 00:00 on its order day.

    Changes are first reduced to the latest per product and the first midnight
    that sees them, and lines to their distinct products and days. A running
    maximum over both then covers at most two rows per product and day, even
    for a product with very many lines or changes. ``lines`` is read twice.
    """
    # Brings a change to the first midnight at or after it.
    to_midnight = F.expr("INTERVAL '1' DAY - INTERVAL '0.000001' SECOND")
    state = F.struct(SEQ, OP, *VALUES)
    known_from = changes.groupBy(KEY, F.to_date(F.col(TIME) + to_midnight).alias("order_date")).agg(F.max_by(state, SEQ).alias("state"))
    asked = lines.select(KEY, "order_date").filter(F.col(KEY).isNotNull() & F.col("order_date").isNotNull()).distinct()
    both = known_from.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(KEY).orderBy("order_date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = both.withColumn("state", F.max_by("state", F.col(f"state.{SEQ}")).over(so_far)).filter(
        F.col("asked") & (F.col(f"state.{OP}") != F.lit("DELETE"))
    )
    prices = valid.select(KEY, "order_date", F.col("state.list_price").alias("list_price"), F.col("state.brand_code").alias("list_brand_code"))
    return lines.join(prices, on=[KEY, "order_date"], how="left").select(
        "order_id", "item_seq", KEY, "order_date", "unit_price", "list_price", "list_brand_code",
        (F.col("unit_price") / F.nullif("list_price", F.lit(0.0))).alias("price_ratio"),
    )
