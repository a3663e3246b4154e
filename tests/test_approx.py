import math

from pyspark.sql import functions as F

from lakestrata import jobs


def test_distinct_orders_within_bound(spark, mid_dir):
    approx = {r.order_date: (r.lines, r.approx_orders) for r in jobs.approx_daily_distinct_orders(spark, mid_dir).collect()}
    exact = {
        r.order_date: (r.lines, r.orders)
        for r in jobs.silver_lines(spark, mid_dir).groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")).collect()
    }
    assert approx.keys() == exact.keys()
    for k, (lines, orders) in exact.items():
        assert approx[k][0] == lines
        if orders <= 10:
            assert approx[k][1] == orders
        else:
            assert abs(approx[k][1] - orders) <= 0.05 * orders


def test_quantiles_within_rank_error(spark, mid_dir):
    lines = jobs.silver_lines(spark, mid_dir)
    values = {}
    for r in lines.select("category_name", "line_total").collect():
        values.setdefault(r.category_name, []).append(r.line_total)
    for r in jobs.approx_line_total_quantiles(spark, mid_dir).collect():
        group = sorted(values[r.category_name])
        assert r.lines == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(group))
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert ranks, "quantile must be a value of the group"
            assert min(abs(rank - target) for rank in ranks) <= max(0.01 * len(group), 0)
