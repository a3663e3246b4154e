"""Plan checks: small dimensions are broadcast, filters reach the scan, no Python runs per row."""

import datetime as dt

from pyspark.sql import functions as F

from lakestrata import jobs
from lakestrata.plans import audit


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_broadcasts_calendar_and_runs_no_python(spark, small_dir):
    text = plan_text(jobs.gold_table(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_audit_window_filter_reaches_the_scan(spark, small_dir):
    log = jobs.raw_table(spark, small_dir, "audit_log")
    df = audit.recent_events(log, dt.datetime(2025, 9, 1), dt.timedelta(minutes=15))
    text = plan_text(df)
    assert "PushedFilters" in text and "event_time" in text.split("PushedFilters")[1]


def test_silver_parses_each_line_once(spark, small_dir):
    from lakestrata.plans import silver

    raw = jobs.raw_table(spark, small_dir, "order_items_raw")
    text = silver.latest_versions(silver.parse_order_lines(silver.keyed_lines(raw)))._jdf.queryExecution().optimizedPlan().toString()
    # One integer check for quantity and one cleaning pass for each of price, discount (two steps) and tax.
    assert text.count("RLIKE") == 1
    assert text.count("regexp_replace") == 4
    # The parse sits above the shuffle on the line key, so it runs in parallel after it.
    assert text.index("RLIKE") < text.index("RepartitionByExpression")


def test_lines_are_not_sorted_to_look_up_a_large_catalogue(spark, small_dir, monkeypatch):
    from lakestrata.operators import joins

    small = sorted(map(str, jobs.order_lines_with_products(spark, small_dir).collect()))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    for job in (jobs.order_lines_with_products, jobs.silver_lines):
        assert "ShuffledHashJoin" in plan_text(job(spark, small_dir))
    assert sorted(map(str, jobs.order_lines_with_products(spark, small_dir).collect())) == small


def test_key_conflicts_look_repeated_keys_up_in_a_hash_table(spark, small_dir):
    text = plan_text(jobs.merge_key_conflicts(spark, small_dir))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_tasks_that_sort_lines_grow_with_the_lines(spark, small_dir, monkeypatch):
    from lakestrata.plans import silver

    raw = jobs.raw_table(spark, small_dir, "order_items_raw")
    monkeypatch.setattr(silver, "LINES_PER_TASK", 100)
    assert silver.keyed_lines(raw).rdd.getNumPartitions() == -(-raw.count() // 100)


def test_lines_of_a_hot_product_are_spread_over_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from lakestrata.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    lines = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, None).when(F.col("id") % 4 < 3, "hot").otherwise(F.col("id").cast("string")).alias("product_id"))
    products = spark.createDataFrame([("hot", "a"), ("3", "b"), ("7", "c"), (None, "d")], "product_id string, brand_code string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = joins.look_up(lines, products, "product_id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.id, r.brand_code) for r in joined) == [(i, "a" if i % 4 in (1, 2) else {3: "b", 7: "c"}.get(i)) for i in range(4000)]
    tasks = [r.task for r in joined]
    assert max(map(tasks.count, set(tasks))) < 1500


def test_tasks_that_look_up_products_grow_with_the_lines(spark, monkeypatch):
    from lakestrata.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "row_tasks", lambda rows: -(-rows.count() // 40))
    lines = spark.range(4000).selectExpr("id", "string(id % 7) AS product_id")
    products = spark.createDataFrame([(str(i), f"b{i}") for i in range(5)], "product_id string, brand_code string")
    joined = joins.look_up(lines, products, "product_id")
    assert joined.rdd.getNumPartitions() == 100
    assert sorted((r.id, r.brand_code) for r in joined.collect()) == [(i, f"b{i % 7}" if i % 7 < 5 else None) for i in range(4000)]


def test_parse_is_compiled_apart_from_the_joins_that_choose_lines(spark, small_dir):
    from lakestrata.plans import silver

    raw = jobs.raw_table(spark, small_dir, "order_items_raw")
    chosen = raw.join(F.broadcast(raw.select("product_id").distinct()), on="product_id", how="left_semi")
    text = silver.parsed_once(chosen)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("RLIKE") == 1
    first, second = text.index("CollectMetrics"), text.rindex("CollectMetrics")
    assert first < text.index("RLIKE") < second < text.index("Join")
