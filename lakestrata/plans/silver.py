"""Silver layer: cleaned dimensions and the parsed, priced, enriched order-line fact.

Dimension rules
    brands     code trimmed, stripped to ASCII letters and digits, lower-cased;
               name trimmed; one row per code (least name, then category).
    category   code trimmed and lower-cased, name trimmed; one row per code.
    date       ``dd-MM-yyyy`` text parsed to ``order_date``; year, quarter and
               week typed strictly; day name upper-cased; rows never dropped.
    products   weights and sizes parsed, codes normalised; one row per id.
    customers  promoted unchanged.

Fact rules
    An order line is rejected when its key is NULL or any of quantity, unit
    price, discount or tax does not parse. Kept lines are priced exactly, one
    version per ``(order_id, item_seq)`` survives (latest arrival, then latest
    file, then least raw values) and products, brands and categories are
    attached by left joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakestrata.functions import (
    cast_int_strict,
    clean_numeric,
    decimal_comma,
    normalize_code,
    normalize_key_alnum,
    normalize_upper,
    parse_date_dmy,
    parse_date_iso,
    percent_to_fraction,
    strip_unit,
    trim_text,
    try_cast_int,
)
from lakestrata.functions.cleaning import fraction_from_percent_text, int_from_text, line_total_from_texts, numeric_text, percent_text, rough_line_total
from lakestrata.operators.dedup import asc_nulls_last, keep_first, keep_least
from lakestrata.operators import joins
from lakestrata.operators.joins import hashed, having_keys, lacking_keys, look_up, most_frequent, split_by_keys
from lakestrata.operators.merge import upsert_latest
from lakestrata.operators.quality import first_failure
from lakestrata.operators.staging import row_tasks, stored
from lakestrata.plans.corrections import note_days

ORDER_KEY = ["order_id", "item_seq"]
# Raw text columns of an order line, in source order; they break ties between versions.
RAW_LINE_COLUMNS = ["dt", "customer_id", "product_id", "quantity", "unit_price", "discount_pct", "tax_amount", "channel"]
# The four numeric columns a kept line must parse.
REQUIRED_NUMERIC = ["quantity", "unit_price", "discount_pct", "tax_amount"]
# So many lines are parsed and sorted by one task, few enough to stay in its memory.
LINES_PER_TASK = 400_000
# Loads of more lines are split first, so that most lines are not shuffled to find versions and products.
SPLIT_LINES = 1_000_000

SILVER_LINE_COLUMNS = [
    "order_id", "item_seq", "dt", "order_date", "customer_id", "product_id", "quantity", "unit_price",
    "discount_pct", "tax_amount", "line_total", "channel", "brand_code", "category_code", "brand_name",
    "category_name", "landing_file", "landed_at",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "brand_code", "category_code", "weight_grams", "length_cm", "width_cm",
    "height_cm", "rating_count", "description",
]


# -- dimensions --------------------------------------------------------------
def silver_brands(brands_raw: DataFrame) -> DataFrame:
    """One row per cleaned brand code; a NULL code is one group and an empty code another."""
    cleaned = brands_raw.select(
        normalize_key_alnum("brand_code").alias("brand_code"),
        trim_text("brand_name").alias("brand_name"),
        normalize_code("category_code").alias("category_code"),
    )
    return keep_least(cleaned, ["brand_code"], ["brand_name", "category_code"])


def silver_category(categories_raw: DataFrame) -> DataFrame:
    """One row per trimmed, lower-cased category code, keeping the least trimmed name."""
    cleaned = categories_raw.select(
        normalize_code("category_code").alias("category_code"),
        trim_text("category_name").alias("category_name"),
    )
    return keep_least(cleaned, ["category_code"], ["category_name"])


def silver_date(dates_raw: DataFrame) -> DataFrame:
    """Typed calendar rows, one per raw row; malformed dates or integers fail the job."""
    return dates_raw.select(
        F.col("date"),
        parse_date_dmy("date").alias("order_date"),
        cast_int_strict("year").alias("year"),
        normalize_upper("day_name").alias("day_name"),
        cast_int_strict("quarter").alias("quarter"),
        cast_int_strict("week_of_year").alias("week_of_year"),
    )


def week_rule() -> Column:
    """The calendar's week rule: ``week_of_year`` between 1 and 53."""
    return F.col("week_of_year").between(1, 53)


def silver_products(products_raw: DataFrame) -> DataFrame:
    """Parsed products, one row per raw product id (least by the cleaned columns, NULLs last)."""
    cleaned = products_raw.select(
        F.col("product_id"),
        F.col("product_name"),
        normalize_code("brand_code").alias("brand_code"),
        normalize_code("category_code").alias("category_code"),
        strip_unit("weight_grams").alias("weight_grams"),
        decimal_comma("length_cm").alias("length_cm"),
        decimal_comma("width_cm").alias("width_cm"),
        decimal_comma("height_cm").alias("height_cm"),
        cast_int_strict("rating_count").alias("rating_count"),
        F.col("description"),
    )
    return keep_least(cleaned, ["product_id"], PRODUCT_COLUMNS[1:])


def silver_customers(customers_raw: DataFrame) -> DataFrame:
    """Customers promoted unchanged: nothing cleaned, deduplicated or joined."""
    return customers_raw.select("customer_id", "phone", "email", "city", "signup_date")


def enriching_dimensions(products: DataFrame, brands: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The columns of silver products, brands and categories that order lines take on."""
    return (
        products.select("product_id", "brand_code", "category_code", F.lit(True).alias("product_matched")),
        brands.select("brand_code", "brand_name"),
        categories.select("category_code", "category_name"),
    )


# -- fact ----------------------------------------------------------------------
def parsed_numeric(quantity: str = "quantity") -> dict[str, Column]:
    """Parse expression of each required numeric column of a raw order line; ``quantity`` names the column of quantities."""
    return {
        "quantity": try_cast_int(quantity),
        "unit_price": clean_numeric("unit_price"),
        "discount_pct": percent_to_fraction("discount_pct"),
        "tax_amount": clean_numeric("tax_amount"),
    }


def reject_reason(quantity: str = "quantity") -> Column:
    """First reason a raw order line is rejected: key, quantity, unit_price, discount_pct, tax_amount."""
    parsed = parsed_numeric(quantity)
    key_missing = F.col("order_id").isNull() | F.col("item_seq").isNull()
    return first_failure([("key", key_missing)] + [(c, parsed[c].isNull()) for c in REQUIRED_NUMERIC])


def parse_order_lines(raw: DataFrame, quantity: str = "quantity") -> DataFrame:
    """Typed order lines with their reject reason; the texts of parsed columns are kept as ``raw_*`` for tie-breaks.

    ``raw`` needs the order-line columns plus ``landing_file`` and ``landed_at``; ``quantity``
    names the column to read quantities from, where they were repaired.
    The numeric texts are cleaned in a first projection and parsed in a
    second, so each regular expression runs once per value although its
    result feeds both the typed column and the exact line total.
    """
    texts = raw.select(
        "*",
        F.trim(quantity).alias("_qty_text"),
        numeric_text("unit_price").alias("_price_text"),
        percent_text("discount_pct").alias("_pct_text"),
        numeric_text("tax_amount").alias("_tax_text"),
    )
    typed = texts.select(
        "*",
        int_from_text(F.col("_qty_text")).alias("_quantity"),
        F.col("_price_text").try_cast("double").alias("_unit_price"),
        fraction_from_percent_text(F.col("_pct_text")).alias("_discount"),
        F.col("_tax_text").try_cast("double").alias("_tax"),
    )
    reason = first_failure(
        [
            ("key", F.col("order_id").isNull() | F.col("item_seq").isNull()),
            ("quantity", F.col("_quantity").isNull()),
            ("unit_price", F.col("_unit_price").isNull()),
            ("discount_pct", F.col("_discount").isNull()),
            ("tax_amount", F.col("_tax").isNull()),
        ]
    )
    amounts = (F.col("_quantity"), F.col("_price_text"), F.col("_pct_text"), F.col("_tax_text"))
    total = F.coalesce(line_total_from_texts(*amounts).cast("double"), rough_line_total(*amounts))
    return typed.select(
        "order_id",
        "item_seq",
        "dt",
        parse_date_iso("dt").alias("order_date"),
        "customer_id",
        "product_id",
        F.col("_quantity").alias("quantity"),
        F.col("_unit_price").alias("unit_price"),
        F.col("_discount").alias("discount_pct"),
        F.col("_tax").alias("tax_amount"),
        total.alias("line_total"),
        "channel",
        "landing_file",
        "landed_at",
        reason.alias("reject_reason"),
        *[F.col(c).alias(f"raw_{c}") for c in REQUIRED_NUMERIC],
    )


def version_order() -> list[Column]:
    """Which version of a key wins: latest arrival, then greatest file name, then least raw values."""
    return [F.col("landed_at").desc_nulls_last(), F.col("landing_file").desc_nulls_last()] + asc_nulls_last(
        [f"raw_{c}" if c in REQUIRED_NUMERIC else c for c in RAW_LINE_COLUMNS]
    )


def kept_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull())


def latest_versions(parsed: DataFrame) -> DataFrame:
    """Kept lines reduced to one version per order-line key.

    Rejected rows sort after every kept version of their key and are dropped
    after the window, which gives the same winners as filtering first but
    evaluates the parse only once (a filter below the window would be pushed
    into the scan and parse every line twice).
    """
    order = [F.col("reject_reason").isNotNull().asc()] + version_order()
    return keep_first(parsed, ORDER_KEY, order).filter(F.col("reject_reason").isNull())


def keyed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines hash-partitioned by their key, so the parse runs after the shuffle.

    Every version of a key then sits in one task, the dedup window needs no
    further exchange, and the regex-heavy parse runs with full parallelism
    whatever the layout of the input files. Raw rows are also narrower than
    parsed ones, so the shuffle moves fewer bytes. The number of tasks grows with
    the lines, so that none has to write its share to disk to sort it.
    """
    return raw.repartition(row_tasks(raw, LINES_PER_TASK), *ORDER_KEY)


def enrich_lines(
    lines: DataFrame, products: DataFrame, brands: DataFrame, categories: DataFrame, keys_from: DataFrame | None = None,
) -> DataFrame:
    """Attach brand and category to each line through its product; unmatched give NULLs.

    Three left joins from the fact, so Spark sees the size of each dimension
    in bytes and broadcasts it while it is small. A catalogue beyond that is
    joined by shuffle without sorting the lines, and hot products are spread over tasks;
    they are looked for in ``keys_from``, such as the raw lines, or else in ``lines``.
    """
    products, brands, categories = enriching_dimensions(products, brands, categories)
    return (
        look_up(lines, products, "product_id", keys_from=keys_from)
        .join(brands, on="brand_code", how="left")
        .join(categories, on="category_code", how="left")
    )


def unenriched_lines(raw: DataFrame) -> DataFrame:
    """Parsed and priced lines, one version per key, for reports that need no product attributes."""
    return latest_versions(parse_order_lines(keyed_lines(raw)))


def repeated_keys(raw: DataFrame) -> DataFrame:
    """The keys that more than one raw line has, stored."""
    keys = raw.select(*ORDER_KEY).repartition(row_tasks(raw, LINES_PER_TASK), *ORDER_KEY)
    return stored(keys.groupBy(*ORDER_KEY).count().filter("count > 1").select(*ORDER_KEY))


def parsed_once(raw: DataFrame) -> DataFrame:
    """The kept lines of ``raw``, parsed.

    The lines are counted before and after the parse, since Spark compiles and moves nothing across a count:
    with the joins that chose the lines, the parse would make one method too long for the JVM to
    optimise, and with the filter below it, each line would be parsed twice.
    """
    counted = raw.observe(Observation(), F.count(F.lit(1)).alias("lines"))
    return kept_lines(parse_order_lines(counted).observe(Observation(), *load_metrics()))


def enriched_in_parts(raw: DataFrame, products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """What ``enrich_lines`` gives for the latest versions of many raw lines, with fewer lines shuffled.

    Only lines whose key may repeat are shuffled by key to find the latest version. Of the others, those of
    the most frequent products take their attributes from a broadcast table, and only the rest are
    shuffled by product. The raw lines are split before they are parsed, so each is parsed once.
    """
    contested, single = split_by_keys(raw, repeated_keys(raw))
    versions = latest_versions(parse_order_lines(keyed_lines(contested)))
    if products.count() <= joins.BROADCAST_ROWS:
        return enrich_lines(versions.union(parsed_once(single)), products, brands, categories)
    attributes, brand_names, category_names = enriching_dimensions(products, brands, categories)
    frequent = F.broadcast(most_frequent(raw, "product_id"))
    common = parsed_once(single.join(frequent, on="product_id", how="left_semi"))
    rare = parsed_once(single.join(frequent, on="product_id", how="left_anti"))
    known = stored(attributes.join(frequent, on="product_id", how="left_semi"))
    looked_up = look_up(versions.union(rare), attributes, "product_id", keys_from=raw)
    return (
        looked_up.unionByName(common.join(F.broadcast(known), on="product_id", how="left"))
        .join(brand_names, on="brand_code", how="left")
        .join(category_names, on="category_code", how="left")
    )


def load_metrics() -> list[Column]:
    """Counts of a load, gathered while its rows are processed (for ``DataFrame.observe``)."""
    return [F.count(F.lit(1)).alias("bronze_rows"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows")]


def silver_order_lines(
    raw: DataFrame, products: DataFrame, brands: DataFrame, categories: DataFrame,
    with_match_flag: bool = False, observation=None,
) -> DataFrame:
    """The silver order-line rows for a set of raw lines, in the silver column order.

    With an ``Observation``, the rows read and rejected are counted by the
    same pass that produces the silver rows (no second scan for the report).
    """
    if observation is None and raw.count() > SPLIT_LINES:
        enriched = enriched_in_parts(raw, products, brands, categories)
    else:
        parsed = parse_order_lines(keyed_lines(raw))
        if observation is not None:
            parsed = parsed.observe(observation, *load_metrics())
        enriched = enrich_lines(latest_versions(parsed), products, brands, categories, keys_from=raw)
    cols = SILVER_LINE_COLUMNS + (["product_matched"] if with_match_flag else [])
    return enriched.select(*cols)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw lines the silver job rejects, unchanged, with the first failing reason."""
    cols = ["order_id", "item_seq", "dt", "customer_id", "product_id", "quantity", "unit_price", "discount_pct", "tax_amount", "channel", "landing_file", "landed_at"]
    return raw.select(*cols, reject_reason().alias("reason")).filter(F.col("reason").isNotNull())


# -- stored upsert -------------------------------------------------------------
SILVER_LINES_TABLE = ("silver", "silver_order_items")


def partition_in(column: str, values) -> Column:
    """Filter on a partition column for a small list of values, NULL included; Spark prunes partitions."""
    values = list(values)
    non_null = [v for v in values if v is not None]
    cond = F.col(column).isin(non_null) if non_null else F.lit(False)
    return cond | F.col(column).isNull() if len(non_null) < len(values) else cond


def stored_version_order() -> list[Column]:
    """Winner between a stored row and an incoming one: latest arrival, then file, then values."""
    return [F.col("landed_at").desc_nulls_last(), F.col("landing_file").desc_nulls_last()] + asc_nulls_last(
        ["dt", "customer_id", "product_id", "quantity", "unit_price", "discount_pct", "tax_amount", "channel"]
    )


def upsert_silver_lines(store, lines: DataFrame, table: tuple[str, str] = SILVER_LINES_TABLE) -> list | None:
    """Upsert silver rows (one per key) into the stored table, partitioned by ``order_date``.

    The first load creates the table. A later load is first staged once, so
    its parse and enrichment run a single time and its lineage is cut. Its
    keys find the stored versions they compete with: the stored table is scanned
    for its key columns only, within the load's order-id range. Only the days of
    those versions, and of the lines that replace them, are rewritten, keeping the
    best version by ``stored_version_order`` for each key. Lines with new keys,
    however late, are added to their days as further files. A run that stops in
    between can be repeated: lines it had added then count as stored versions.
    Returns the ``order_date`` values with changed lines (NULL included), or
    ``None`` when it created the table.
    """
    layer, name = table
    if store.create_if_absent(lines.select(*SILVER_LINE_COLUMNS), layer, name, partition_by=["order_date"]):
        return None
    batch = store.stage(lines.select(*SILVER_LINE_COLUMNS), layer, f"{name}_incoming")
    target = store.read(layer, name)
    # Order ids grow over time, so the incoming id range lets Parquet statistics skip
    # the row groups of old orders before the key lookup; the result is unchanged.
    lo, hi = batch.agg(F.min("order_id"), F.max("order_id")).first()
    candidates = target.select(*ORDER_KEY, "order_date").filter(F.col("order_id").between(lo, hi))
    held = store.stage(candidates.join(hashed(batch.select(*ORDER_KEY)), on=ORDER_KEY, how="left_semi"), layer, f"{name}_held")
    held_keys = held.select(*ORDER_KEY)
    revised = having_keys(batch.select(*ORDER_KEY, "order_date"), held_keys)
    rewritten = [r[0] for r in held.union(revised).select("order_date").distinct().collect()]
    loaded = [r[0] for r in batch.select("order_date").distinct().collect()]
    incoming = batch.select(*target.columns)
    if rewritten:
        affected = target.filter(partition_in("order_date", rewritten))
        arriving = incoming.filter(partition_in("order_date", rewritten))
        # Only the few keys with a stored and an incoming version are sorted to find the better one.
        contested = upsert_latest(
            having_keys(affected, held_keys).select(*target.columns),
            having_keys(arriving, held_keys).select(*target.columns),
            ORDER_KEY, stored_version_order(),
        )
        others = lacking_keys(affected.union(arriving), held_keys).select(*target.columns)
        store.replace_partitions(others.union(contested), layer, name, rewritten)
    added = [day for day in loaded if day not in rewritten]
    if added:
        store.append(incoming.filter(partition_in("order_date", added)).hint("rebalance", "order_date"), layer, name)
    return list({*rewritten, *loaded})


def replace_lines(store, lines: DataFrame, table: tuple[str, str] = SILVER_LINES_TABLE) -> None:
    """Put ``lines`` in place of the stored lines with the same keys, and correct gold's days later.

    The order dates involved are noted for the gold refresh before anything changes. ``lines`` must be stored.
    """
    stored = store.read(*table)
    keys = hashed(lines.select(*ORDER_KEY))
    moved_from = stored.select(*ORDER_KEY, "order_date").join(keys, on=ORDER_KEY, how="left_semi")
    days = [r[0] for r in moved_from.select("order_date").union(lines.select("order_date")).distinct().collect()]
    if days:
        note_days(store, days)
        others = stored.filter(partition_in("order_date", days)).join(keys, on=ORDER_KEY, how="left_anti")
        store.replace_partitions(others.select(*stored.columns).union(lines.select(*stored.columns)), *table, days)


# What an order line takes from its product.
ATTACHED = ["brand_code", "category_code", "brand_name", "category_name"]


def product_attributes(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """``product_id`` and the ``ATTACHED`` columns that its order lines get, one row per product."""
    return enrich_lines(products.select("product_id").filter(F.col("product_id").isNotNull()), products, brands, categories).select("product_id", *ATTACHED)


def days_with_products(lines: DataFrame, products: DataFrame) -> list:
    """The order dates, NULL included, on which any of ``products`` (column ``product_id``) was ordered."""
    return [r[0] for r in lines.select("product_id", "order_date").join(products, on="product_id", how="left_semi").select("order_date").distinct().collect()]


def refresh_enrichment(
    store, products: DataFrame, brands: DataFrame, categories: DataFrame, days: list, table: tuple[str, str] = SILVER_LINES_TABLE,
) -> None:
    """Give the stored silver lines of ``days`` the brands and categories of the current dimensions.

    Needed after a corrected product, brand or category export, since stored
    lines carry the names they were enriched with. Other days stay as they are.
    """
    stored = store.read(*table)
    lines = stored.filter(partition_in("order_date", days)).drop(*ATTACHED)
    store.replace_partitions(enrich_lines(lines, products, brands, categories).select(*stored.columns), *table, days)
