import datetime as dt

from lakestrata.plans import gold

D1, D2 = dt.date(2025, 8, 1), dt.date(2025, 8, 2)
LINES = "order_date date, category_name string, brand_name string, order_id bigint, line_total double"
DATES = "date string, order_date date, year int, day_name string, quarter int, week_of_year int"


def test_repeated_calendar_dates_repeat_lines(spark):
    lines = spark.createDataFrame(
        [(D1, "Cat", "B", 1, 10.10), (D1, "Cat", "B", 1, 0.20), (D1, "Cat", "B", 2, 5.0), (D2, "Cat", None, 3, 1.0), (None, None, None, 4, 2.0)], LINES
    )
    dates = spark.createDataFrame(
        [("01-08-2025", D1, 2025, "FRIDAY", 3, -31), ("01-08-2025", D1, 2025, "FRIDAY", 3, -31), ("02-08-2025", D2, 2025, "SATURDAY", 3, -31),
         ("02-08-2025", D2, 2025, "FRIDAY", 1, -31)],
        DATES,
    )
    got = {tuple(r[:6]): (r.revenue, r.line_items, r.orders) for r in gold.daily_category_revenue(lines, dates).collect()}
    assert got == {
        (D1, "FRIDAY", 3, 2025, "Cat", "B"): (30.6, 6, 2),  # an exact repeat doubles revenue and lines, not orders
        (D2, "SATURDAY", 3, 2025, "Cat", None): (1.0, 1, 1),
        (D2, "FRIDAY", 1, 2025, "Cat", None): (1.0, 1, 1),  # a disagreeing repeat forms its own group
        (None, None, None, None, None, None): (2.0, 1, 1),
    }
    totals = {r.category_name: (r.revenue, r.line_items, r.order_groups) for r in gold.category_totals(gold.daily_category_revenue(lines, dates)).collect()}
    assert totals == {"Cat": (32.6, 8, 4), None: (2.0, 1, 1)}


def test_revenue_sum_is_exact(spark):
    lines = spark.createDataFrame([(D1, "c", "b", i, 0.1) for i in range(1000)], LINES)
    dates = spark.createDataFrame([("01-08-2025", D1, 2025, "FRIDAY", 3, -31)], DATES)
    assert gold.daily_category_revenue(lines, dates).first().revenue == 100.0


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    from lakestrata import jobs

    def rows():
        return sorted((tuple(r) for r in jobs.gold_table(spark, small_dir).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert few == many


def test_no_line_total_is_too_large(spark):
    lines = spark.createDataFrame([(D1, "c", "b", 1, 99999999999999999.0), (D1, "c", "b", 2, 1.0), (D1, "c", "a", 3, 1e40), (D1, "c", "a", 4, None)], LINES)
    dates = spark.createDataFrame([], DATES)
    result = gold.daily_category_revenue(lines, dates)
    assert {r.brand_name: (r.revenue, r.line_items) for r in result.collect()} == {"b": (1e17, 2), "a": (1e40, 2)}
    assert gold.category_totals(result).first().revenue == 1e40


def test_tasks_that_count_orders_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(gold, "row_tasks", lambda lines: -(-lines.count() // 50))
    lines = spark.createDataFrame([(D1, "c", "b", i // 2, 0.5) for i in range(1000)], LINES)
    result = gold.daily_category_revenue(lines, spark.createDataFrame([], DATES))
    plan = result._jdf.queryExecution().executedPlan().toString()
    # Lines are dealt out once, by group and order, and no sums are held per order before that.
    [dealt] = [line for line in plan.splitlines() if "Exchange" in line and "order_id" in line]
    assert ", 20)" in dealt and "REPARTITION_BY_NUM" in dealt
    assert [(r.revenue, r.line_items, r.orders) for r in result.collect()] == [(500.0, 1000, 500)]
