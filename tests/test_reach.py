import random

from pyspark.sql import functions as F

from lakestrata.plans.reach import category_reach, daily_reach, reach


def test_distinct_counts_over_spans(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["a", "b", None]), pick.choice(["2025-01-30", "2025-02-01", "2025-02-03", None]), pick.randrange(9000), pick.choice([None, *map(str, range(3000))])) for _ in range(30_000)]
    rows += [("few", "2025-02-03", k % 10, "x") for k in range(100)]
    lines = spark.createDataFrame(rows, "category_name string, day string, order_id bigint, customer_id string").withColumn("order_date", F.to_date("day"))
    daily = daily_reach(lines).cache()
    week = {"2025-01-30": "2025-01-27", "2025-02-01": "2025-01-27", "2025-02-03": "2025-02-03"}
    exact = {}
    for category, day, order, customer in rows:
        for span, start in [("all", None)] + ([("week", week[day]), ("month", day[:8] + "01")] if day else []):
            for key in ((span, start, False, category), (span, start, True, None)):
                n, orders, customers = exact.setdefault(key, [0, set(), set()])
                exact[key][0] = n + 1
                orders.add(order)
                customers |= {customer} - {None}
    found = {(r.span, str(r.span_start) if r.span_start else None, r.all_categories, r.category_name): r for r in category_reach(daily).collect()}
    assert found.keys() == exact.keys()
    for key, (n, orders, customers) in exact.items():
        row = found[key]
        assert row.line_items == n
        for estimate, true in ((row.orders, len(orders)), (row.customers, len(customers))):
            assert abs(estimate - true) <= (0.05 * true if true > 10 else 0), key
    two_days = reach(daily.filter("category_name = 'few' OR order_date IS NULL"), [])
    assert two_days.first().line_items == 100 + sum(day is None for _, day, _, _ in rows)
    daily.unpersist()
