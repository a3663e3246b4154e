"""The customer export keeps every value as it is."""

from lakestrata import jobs
from lakestrata.session import scratch_dir


def test_odd_texts_survive(spark):
    folder = scratch_dir(spark, "odd_customers")
    # Made-up customers with a line break, quotes, an empty text, NULLs and padding.
    customers = [("C1", "555", "", "New\nTown", "2024-01-01"), ("C1", "555", "", "New\nTown", "2024-01-01"), ("c2", None, 'a"b,c', " x ", None), (None, "1", "e", "c", "d"), ("C3", "1", "e", "c", "d")]
    spark.createDataFrame(customers, "customer_id string, phone string, email string, city string, signup_date string").write.parquet(f"{folder}/customers_raw.parquet")
    lines = spark.range(3).selectExpr(
        "id AS order_id", "1 AS item_seq", "'2025-08-01' AS dt", "element_at(array('C1', 'c2', null), int(id + 1)) AS customer_id", "'P' AS product_id", "'1' AS quantity",
        "'1' AS unit_price", "'0' AS discount_pct", "'0' AS tax_amount", "'app' AS channel", "'f.csv' AS landing_file", "timestamp_ntz'2025-08-02 00:00:00' AS landed_at",
    )
    lines.write.parquet(f"{folder}/order_items_raw.parquet")
    found = [tuple(r) for r in jobs.customer_import_filter(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(customers[:3], key=str)
