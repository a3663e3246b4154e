from pyspark.sql import functions as F

from lakestrata.plans import access

LINES = "order_id bigint, customer_id string, channel string"


def test_row_filter_hides_app_and_null(spark):
    # Customer ids, channels and phone numbers in this module are made up for the tests.
    df = spark.createDataFrame([(1, "C1", "app"), (2, None, "web"), (3, "C3", None), (4, "C4", "App"), (2, None, "web")], LINES)
    assert access.order_lines_for_reader(df, is_admin=True).count() == 5
    reader = access.order_lines_for_reader(df, is_admin=False)
    assert sorted(r.order_id for r in reader.collect()) == [2, 2, 4]
    assert {r.customer_id for r in reader.collect()} == {access.CUSTOMER_MASK}


def test_sql_functions_agree_with_dataframe_policies(spark):
    access.register_policy_functions(spark)
    df = spark.createDataFrame([(1, "C1", "app"), (2, None, "web"), (3, "C3", None)], LINES)
    df.createOrReplaceTempView("policy_lines")
    via_sql = spark.sql("SELECT order_id, mask_customer(customer_id, false) AS c FROM policy_lines WHERE channel_visible(channel, false)")
    assert [tuple(r) for r in via_sql.collect()] == [(2, access.CUSTOMER_MASK)]


def test_tag_policies_follow_the_tag_to_any_table(spark):
    customers = access.tag_phone_columns(spark.createDataFrame([("C1", "555", "e"), ("C2", None, None)], "customer_id string, phone string, email string"))
    suppliers = access.tag_phone_columns(spark.createDataFrame([("S1", "777", "888")], "id string, office string, mobile string"), ["office", "mobile"])
    assert [r.phone for r in access.mask_phones(customers, False).collect()] == ["***", "***"]
    assert [tuple(r) for r in access.mask_phones(suppliers, False).collect()] == [("S1", "***", "***")]
    assert [r.phone for r in access.mask_phones(customers, True).collect()] == ["555", None]
    masked = access.mask_phones(customers, False)
    assert access.PHONE_TAG in masked.schema["phone"].metadata["tags"]


def test_tag_row_filter(spark):
    gold = access.tag_sensitive_category(spark.createDataFrame([("Electronics", 1), ("Books", 2), (None, 3)], "category_name string, v int"))
    assert [r.v for r in access.hide_restricted_category(gold, False).collect()] == [2]
    assert access.hide_restricted_category(gold, True).count() == 3
    untagged = spark.createDataFrame([("Electronics", 1)], "category_name string, v int")
    assert access.hide_restricted_category(untagged, False).count() == 1
    assert access.hide_restricted_category(gold.withColumn("category_name", F.upper("category_name")), False).count() == 3
