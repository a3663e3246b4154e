import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestrata.plans import silver

T0 = dt.datetime(2025, 8, 2, 2, 0)
T1 = dt.datetime(2025, 8, 3, 2, 0)
RAW_SCHEMA = (
    "order_id bigint, item_seq int, dt string, customer_id string, product_id string, quantity string, "
    "unit_price string, discount_pct string, tax_amount string, channel string, landing_file string, landed_at timestamp_ntz"
)


def line(order_id, item_seq, quantity="1", price="10.00", file="f1.csv", at=T0, dt_="2025-08-01", product="P1", customer="C1", channel="app"):
    return (order_id, item_seq, dt_, customer, product, quantity, price, "10%", "1.00", channel, file, at)


def dims(spark):
    products = spark.createDataFrame(
        [("P1", "n", " B ", "c1 ", "1g", "1", "1", "1", "1", None), ("P2", "n", "zz", "c9", "1g", "1", "1", "1", "1", None),
         ("P3", "n", "B@", "C1", "1g", "1", "1", "1", "1", None)],
        "product_id string, product_name string, brand_code string, category_code string, weight_grams string, "
        "length_cm string, width_cm string, height_cm string, rating_count string, description string",
    )
    brands = spark.createDataFrame([("B@", " Brand ", "C1")], "brand_code string, brand_name string, category_code string")
    categories = spark.createDataFrame([("C1", "Cat")], "category_code string, category_name string")
    return silver.silver_products(products), silver.silver_brands(brands), silver.silver_category(categories)


def test_brands_collapse_cleaned_codes(spark):
    raw = spark.createDataFrame(
        [("VOLT@", "Volt", "ELE"), ("volt", " Alpha ", "ele"), (" VOLT*", None, "x"), (None, "n1", "a"), (None, "n0", "b"), ("@@", "e", "z")],
        "brand_code string, brand_name string, category_code string",
    )
    got = {r.brand_code: (r.brand_name, r.category_code) for r in silver.silver_brands(raw).collect()}
    assert got == {"volt": ("Alpha", "ele"), None: ("n0", "b"), "": ("e", "z")}


def test_category_repeats_collapse(spark):
    raw = spark.createDataFrame([("app", "Apparel"), ("app", "Apparel"), (" APP", " Apparel Co"), ("Toy ", None)], "category_code string, category_name string")
    got = sorted((r.category_code, r.category_name) for r in silver.silver_category(raw).collect())
    assert got == [("app", "Apparel"), ("toy", None)]


def test_date_keeps_repeats_and_fails_on_bad_text(spark):
    raw = spark.createDataFrame(
        [("01-08-2025", "2025", "friday ", "3", "-31"), ("01-08-2025", "2025", "friday ", "3", "-31"), ("02-08-2025", " 2025", "Sat", "3", None)],
        "date string, year string, day_name string, quarter string, week_of_year string",
    )
    out = silver.silver_date(raw)
    assert out.count() == 3
    assert out.filter(~silver.week_rule()).count() == 2
    bad = spark.createDataFrame([("31-02-2025", "2025", "x", "1", "1")], raw.schema)
    with pytest.raises(Exception):
        silver.silver_date(bad).collect()


def test_products_keep_least_cleaned_row(spark):
    raw = spark.createDataFrame(
        [("P1", "b", "X", "c", "2g", "1,5", "1", "1", "3", None), ("P1", "a", "Y", "c", None, "1", "1", "1", "3", "d"), ("P1", "a", "Y", "c", "5g", "1", "1", "1", "3", "d")],
        "product_id string, product_name string, brand_code string, category_code string, weight_grams string, "
        "length_cm string, width_cm string, height_cm string, rating_count string, description string",
    )
    (row,) = silver.silver_products(raw).collect()
    assert (row.product_name, row.brand_code, row.weight_grams) == ("a", "y", 5.0)


def test_reject_reasons_in_order(spark):
    # Deliberately unparseable values, made up for the test.
    raw = spark.createDataFrame(
        [
            line(None, 1, quantity="Two"),
            line(1, 1, quantity="Two", price="N/A"),
            line(1, 2, price="N/A"),
            (1, 3, "2025-08-01", "C", "P1", "1", "1.00", None, "1", "web", "f", T0),
            (1, 4, "2025-08-01", "C", "P1", "1", "1.00", "5%", "N/A", "web", "f", T0),
            line(1, 5),
        ],
        RAW_SCHEMA,
    )
    reasons = sorted((r.item_seq, r.reason) for r in silver.quarantine(raw).collect())
    assert reasons == [(1, "key"), (1, "quantity"), (2, "unit_price"), (3, "discount_pct"), (4, "tax_amount")]


def test_version_choice_and_enrichment(spark):
    raw = spark.createDataFrame(
        [
            line(1, 1, quantity="1", at=T0, file="f1.csv"),
            line(1, 1, quantity="3", at=T1, file="f2.csv"),            # later arrival wins
            line(1, 1, quantity="Two", at=dt.datetime(2025, 9, 1), file="f3.csv"),  # rejected, cannot win
            line(2, 1, quantity="2", at=T0, file="f1.csv"),
            line(2, 1, quantity="5", at=T0, file="f1_corrections.csv"),  # same time: greater file name wins
            line(3, 1, quantity="4", at=T0, customer="C2"),
            line(3, 1, quantity="4", at=T0, customer="C1"),            # same file: least raw values win
            line(4, 1, product="P2"),                                  # product known, brand and category not
            line(5, 1, product="P404"),                                # unknown product
            line(6, 1, product="P3"),  # product keeps the '@' its brand code lost in cleaning: no brand match
        ],
        RAW_SCHEMA,
    )
    out = {(r.order_id, r.item_seq): r for r in silver.silver_order_lines(raw, *dims(spark), with_match_flag=True).collect()}
    assert out[(1, 1)].quantity == 3 and out[(1, 1)].landing_file == "f2.csv"
    assert out[(2, 1)].quantity == 5
    assert out[(3, 1)].customer_id == "C1"
    assert (out[(1, 1)].brand_name, out[(1, 1)].category_name, out[(1, 1)].brand_code) == ("Brand", "Cat", "b")
    assert (out[(6, 1)].brand_code, out[(6, 1)].brand_name, out[(6, 1)].category_name) == ("b@", None, "Cat")
    assert (out[(4, 1)].brand_name, out[(4, 1)].category_name, out[(4, 1)].product_matched) == (None, None, True)
    assert out[(5, 1)].product_matched is None
    assert out[(1, 1)].line_total == pytest.approx(3 * 10 * 0.9 + 1)


def test_rows_are_conserved(spark, small_dir):
    from lakestrata.jobs import raw_table
    from lakestrata.plans import reports

    raw = raw_table(spark, small_dir, "order_items_raw")
    report = reports.order_items_load_report(raw).first()
    assert report.bronze_rows == raw.count()
    assert report.rejected_rows == silver.quarantine(raw).count()
    assert report.silver_rows == silver.silver_order_lines(raw, *dims(spark)).count()


def test_upsert_updates_inserts_keeps_and_is_idempotent(spark, store):
    products, brands, categories = dims(spark)

    def load(rows):
        return silver.silver_order_lines(spark.createDataFrame(rows, RAW_SCHEMA), products, brands, categories)

    assert silver.upsert_silver_lines(store, load([line(1, 1), line(2, 1), line(3, 1, dt_="2025-08-05")])) is None
    second = load([line(1, 1, quantity="9", at=T1, file="f2.csv"), line(4, 1, at=T1, file="f2.csv"),
                   line(3, 1, quantity="7", at=T1, file="f2.csv", dt_="2025-08-06")])
    silver.upsert_silver_lines(store, second)
    silver.upsert_silver_lines(store, second)
    table = store.read(*silver.SILVER_LINES_TABLE)
    got = {(r.order_id, r.item_seq): (r.quantity, r.order_date) for r in table.collect()}
    assert got == {
        (1, 1): (9, dt.date(2025, 8, 1)),
        (2, 1): (1, dt.date(2025, 8, 1)),
        (3, 1): (7, dt.date(2025, 8, 6)),   # moved to another day; the emptied day is cleared
        (4, 1): (1, dt.date(2025, 8, 1)),
    }
    # An older file replayed after a newer one changes nothing.
    silver.upsert_silver_lines(store, load([line(1, 1, quantity="1", at=T0)]))
    assert store.read(*silver.SILVER_LINES_TABLE).filter("order_id = 1").first().quantity == 9
    assert store.read(*silver.SILVER_LINES_TABLE).filter(F.col("order_date") == F.lit(dt.date(2025, 8, 5))).count() == 0
    # A line first delivered without a date, then corrected with one, leaves the NULL day empty.
    silver.upsert_silver_lines(store, load([line(5, 1, at=T0, dt_=None)]))
    assert store.read(*silver.SILVER_LINES_TABLE).filter(F.col("order_date").isNull()).count() == 1
    silver.upsert_silver_lines(store, load([line(5, 1, at=T1, file="f2.csv", dt_="2025-08-02")]))
    table = store.read(*silver.SILVER_LINES_TABLE)
    assert table.filter(F.col("order_date").isNull()).count() == 0
    assert table.filter("order_id = 5").count() == 1


def test_late_lines_with_new_keys_leave_stored_files_alone(spark, store):
    products, brands, categories = dims(spark)

    def load(rows):
        return silver.silver_order_lines(spark.createDataFrame(rows, RAW_SCHEMA), products, brands, categories)

    def files():
        named = store.read(*silver.SILVER_LINES_TABLE).select("order_date", F.input_file_name().alias("file"))
        return {r.order_date: set(r.files) for r in named.groupBy("order_date").agg(F.collect_set("file").alias("files")).collect()}

    silver.upsert_silver_lines(store, load([line(k, 1, dt_=f"2025-08-0{1 + k % 3}") for k in range(1, 10)]))
    before = files()
    late = load([line(5, 2, at=T1, file="f2.csv", dt_="2025-08-01"), line(20, 1, at=T1, file="f2.csv", dt_="2025-08-09"),
                 line(21, 1, at=T1, file="f2.csv", dt_=None), line(2, 1, quantity="8", at=T1, file="f2.csv", dt_="2025-08-03")])
    changed = silver.upsert_silver_lines(store, late)
    first, second, third, ninth = (dt.date(2025, 8, day) for day in (1, 2, 3, 9))
    assert set(changed) == {first, third, ninth, None}
    after = files()
    assert before[first] < after[first] and before[second] == after[second] and not before[third] & after[third]
    # A repeated load, as after a run that stopped halfway, adds nothing.
    rows = sorted(map(str, store.read(*silver.SILVER_LINES_TABLE).collect()))
    silver.upsert_silver_lines(store, late)
    assert sorted(map(str, store.read(*silver.SILVER_LINES_TABLE).collect())) == rows and len(rows) == 12


def test_keep_least_matches_brute_force_on_a_hot_key(spark):
    import random

    from lakestrata.operators.dedup import keep_least

    rnd = random.Random(2)
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.choice(["x", "y", None]), rnd.choice([1, 2, None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, s string, n int")
    got = {r.k: (r.s, r.n) for r in keep_least(df, ["k"], ["s", "n"]).collect()}
    expected = {}
    for k, s_, n in rows:
        cand = (s_, n)
        best = expected.get(k)
        rank = lambda v: ((v[0] is None, v[0] or ""), (v[1] is None, v[1] or 0))
        if best is None or rank(cand) < rank(best):
            expected[k] = cand
    assert got == expected


def test_withdrawn_file_leaves_and_stays_out(spark, store):
    from lakestrata.plans import gold, withdrawal

    products, brands, categories = dims(spark)
    dates = silver.silver_date(spark.createDataFrame([("01-08-2025", "2025", "Friday", "3", "31")], "date string, year string, day_name string, quarter string, week_of_year string"))
    good = [line(1, 1, quantity="1", at=T0), line(2, 1, at=T0)]
    # The faulty file replaces one line, moves it to another day and brings a line of its own.
    faulty = [line(1, 1, quantity="9", at=T1, file="bad.csv", dt_="2025-08-02"), line(3, 1, at=T1, file="bad.csv")]
    raw = spark.createDataFrame(good + faulty, RAW_SCHEMA)
    withdrawal.append_landed_lines(store, raw)
    silver.upsert_silver_lines(store, silver.silver_order_lines(store.read(*withdrawal.BRONZE_LINES), products, brands, categories))
    gold.refresh_gold(store, store.read(*silver.SILVER_LINES_TABLE), dates)

    files = spark.createDataFrame([("bad.csv",)], "landing_file string")
    for _ in range(2):
        withdrawal.withdraw_files(store, files, (products, brands, categories), dates)
        withdrawal.append_landed_lines(store, raw.filter("landing_file = 'bad.csv'"))
        lines = store.read(*silver.SILVER_LINES_TABLE).collect()
        assert sorted((r.order_id, r.quantity, r.order_date.day) for r in lines) == [(1, 1, 1), (2, 1, 1)]
        assert [(r.order_date.day, r.line_items) for r in store.read(*gold.GOLD_TABLE).collect()] == [(1, 2)]
        assert store.read(*withdrawal.BRONZE_LINES).count() == 2


def test_upsert_compares_only_keys_with_two_versions(spark, store, monkeypatch):
    products, brands, categories = dims(spark)
    compared = []

    def upsert_latest(target, source, *rest):
        compared.append((target.count(), source.count()))
        return upsert(target, source, *rest)

    upsert = silver.upsert_latest
    monkeypatch.setattr(silver, "upsert_latest", upsert_latest)
    for rows in ([line(k, 1) for k in range(20)], [line(3, 1, quantity="4", at=T1, file="f2.csv"), line(30, 1, at=T1, file="f2.csv")]):
        silver.upsert_silver_lines(store, silver.silver_order_lines(spark.createDataFrame(rows, RAW_SCHEMA), products, brands, categories))
    assert compared == [(1, 1)]
    assert {r.order_id: r.quantity for r in store.read(*silver.SILVER_LINES_TABLE).collect()} == {**{k: 1 for k in range(20)}, 3: 4, 30: 1}


def test_large_loads_give_the_same_lines_with_few_of_them_shuffled(spark, store, monkeypatch):
    from lakestrata.operators import joins

    # Made-up lines: repeated keys, exact repeats, rejected versions, and lines without key, product or customer.
    rows = [line(k, 1, price=f"{k}.50", product=f"P{k % 7 if k % 2 else k}") for k in range(1, 400)]
    rows += [line(k, 1, quantity="2", file="f2.csv", at=T0 + dt.timedelta(days=1), dt_="2025-08-02") for k in range(1, 60)]
    rows += [line(k, 1, quantity="Two", file="f3.csv", at=T0 + dt.timedelta(days=2)) for k in range(50, 90)] + rows[100:120]
    rows += [line(None, 1), line(900, None), line(901, 1, product=None), line(902, 1, customer=None), line(903, 1, price="N/A")]
    raw = store.stage(spark.createDataFrame(rows, RAW_SCHEMA), "bronze", "lines")
    products = spark.createDataFrame([(f"P{k}", f"b{k % 3}", "c") for k in range(300)], "product_id string, brand_code string, category_code string")
    brands = spark.createDataFrame([("b0", "Zero"), ("b1", "One")], "brand_code string, brand_name string")
    categories = spark.createDataFrame([("c", "Cups")], "category_code string, category_name string")
    expected = sorted(map(str, silver.silver_order_lines(raw, products, brands, categories, with_match_flag=True).collect()))
    monkeypatch.setattr(silver, "SPLIT_LINES", 10)
    for small_enough in (1000, 5):
        monkeypatch.setattr(joins, "BROADCAST_ROWS", small_enough)
        assert sorted(map(str, silver.silver_order_lines(raw, products, brands, categories, with_match_flag=True).collect())) == expected
    possible, others = joins.split_by_keys(raw, silver.repeated_keys(raw))
    assert possible.count() + others.count() == len(rows)
    # All lines of repeated keys are among the possible ones, which are not many more.
    assert others.groupBy("order_id", "item_seq").count().filter("count > 1").count() == 0
    assert possible.count() < len(rows) / 2 + 60


def test_many_replaced_versions_leave_other_stored_lines_unshuffled(spark, store, monkeypatch):
    from lakestrata.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    rows = store.stage(spark.range(2000).selectExpr("id AS order_id", "int(id % 3) AS item_seq", "string(id) AS note"), "silver", "rows")
    keys = store.stage(rows.filter("order_id % 40 = 0").select("order_id", "item_seq"), "silver", "keys")
    having, lacking = joins.having_keys(rows, keys), joins.lacking_keys(rows, keys)
    assert {r["order_id"] for r in having.collect()} == set(range(0, 2000, 40))
    assert sorted(r["order_id"] for r in lacking.collect()) == [k for k in range(2000) if k % 40]
    # The filter of possible matches lies below the join that shuffles.
    for found in (having, lacking):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("shuffle_hash") < plan.rindex("getbit")
