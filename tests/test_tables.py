import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F


def test_overwrite_is_versioned_and_failed_writes_keep_old_rows(spark, store):
    store.overwrite(spark.range(5), "bronze", "t")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception):
        store.overwrite(bad, "bronze", "t")
    assert store.read("bronze", "t").count() == 5
    # The new content may be computed from the table itself.
    store.rewrite("bronze", "t", lambda df: df.filter("id < 2"))
    assert sorted(r.id for r in store.read("bronze", "t").collect()) == [0, 1]
    assert spark.table(f"{store.env}_bronze.t").count() == 2


def test_append_and_create_if_absent(spark, store):
    assert store.create_if_absent(spark.range(2), "bronze", "a")
    assert not store.create_if_absent(spark.range(9), "bronze", "a")
    store.append(spark.range(2), "bronze", "a")
    assert store.read("bronze", "a").count() == 4


def test_schema_checked_append(spark, store):
    base = spark.createDataFrame([(1, "x")], "id long, v string")
    store.append_checked(base, "bronze", "c")
    store.append_checked(spark.createDataFrame([("y", 2)], "v string, id long"), "bronze", "c")
    with pytest.raises(ValueError):
        store.append_checked(spark.createDataFrame([(3, 4)], "id long, v int"), "bronze", "c")
    with pytest.raises(ValueError):
        store.append_checked(spark.createDataFrame([(3,)], "id long"), "bronze", "c")
    with pytest.raises(ValueError):
        store.append_checked(spark.createDataFrame([(3, "z", 1.5)], "id long, v string, w double"), "bronze", "c")
    assert store.read("bronze", "c").count() == 2
    store.append_checked(spark.createDataFrame([(3, "z", 1.5)], "id long, v string, w double"), "bronze", "c", allow_new_columns=True)
    rows = sorted((r.id, r.v, r.w) for r in store.read("bronze", "c").collect())
    assert rows == [(1, "x", None), (2, "y", None), (3, "z", 1.5)]


def test_compaction_keeps_rows_and_reduces_files(spark, store):
    df = spark.range(1000).withColumn("k", F.col("id") % 3).repartition(40)
    store.overwrite(df.union(df.limit(10)), "bronze", "small_files")
    before = sorted(tuple(r) for r in store.read("bronze", "small_files").collect())
    old_location = store.location("bronze", "small_files")
    store.compact("bronze", "small_files")
    new_location = store.location("bronze", "small_files")
    assert sorted(tuple(r) for r in store.read("bronze", "small_files").collect()) == before
    local = new_location.replace("file:", "")
    assert len(glob.glob(f"{local}/*.parquet")) <= 2
    assert len(glob.glob(f"{old_location.replace('file:', '')}/*.parquet")) >= 20


def test_compaction_shuffles_no_rows(spark, store, monkeypatch):
    store.overwrite(spark.range(1000).repartition(20), "bronze", "small_files")
    plans, overwrite = [], store.overwrite

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return overwrite(df, *args)

    monkeypatch.setattr(store, "overwrite", noted)
    store.compact("bronze", "small_files")
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert store.read("bronze", "small_files").count() == 1000


def test_partition_replacement_ignores_a_dynamic_session_default(spark, store):
    from pyspark.sql import functions as F

    df = spark.range(6).withColumn("p", (F.col("id") % 3).cast("int"))
    store.overwrite(df, "silver", "parts", partition_by=["p"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.replace_partitions(spark.createDataFrame([(10, 1)], "id long, p int"), "silver", "parts", [1, 2])
        store.replace_partitions(spark.createDataFrame([(20, 0)], "id long, p int"), "silver", "parts", [0])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert sorted((r.id, r.p) for r in store.read("silver", "parts").collect()) == [(10, 1), (20, 0)]


def test_replacement_that_stops_before_the_switch_loses_nothing(spark, store, monkeypatch):
    df = spark.sql("select id, if(id % 3 = 0, null, date_add(date'2025-08-01', cast(id % 3 as int))) d from range(9)")
    store.overwrite(df, "silver", "days", partition_by=["d"])
    before = sorted(r.id for r in store.read("silver", "days").collect())

    def merged():
        # Moves every line of the NULL day to 2 August.
        current = store.read("silver", "days").filter("d is null or d = date'2025-08-02'")
        return current.withColumn("d", F.lit(dt.date(2025, 8, 2)))

    touched = [None, dt.date(2025, 8, 2)]
    with monkeypatch.context() as patch:
        patch.setattr(store, "_switch_partitions", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.replace_partitions(merged(), "silver", "days", touched)
    assert sorted(r.id for r in store.read("silver", "days").collect()) == before
    store.replace_partitions(merged(), "silver", "days", touched)
    assert sorted((r.id, r.d.day) for r in store.read("silver", "days").collect()) == [(i, 3 if i % 3 == 2 else 2) for i in range(9)]
    store.append(spark.sql("select 9L id, cast(null as date) d"), "silver", "days")
    assert [r.id for r in store.read("silver", "days").filter("d is null").collect()] == [9]


def test_line_break_inside_a_description_is_one_row(spark, tmp_path):
    from lakestrata.sources.exports import read_csv_snapshot

    (tmp_path / "products.csv").write_text('product_id,description\nP1,"two\nlines"\nP2,one\n')
    rows = [tuple(r) for r in read_csv_snapshot(spark, f"file://{tmp_path}/products.csv", multi_line=True).collect()]
    assert rows == [("P1", "two\nlines"), ("P2", "one")]
