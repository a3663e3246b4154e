import datetime as dt

from lakestrata.plans import reports

RAW = (
    "order_id bigint, item_seq int, dt string, customer_id string, product_id string, quantity string, "
    "unit_price string, discount_pct string, tax_amount string, channel string, landing_file string, landed_at timestamp_ntz"
)


def test_late_lines_per_file(spark):
    # Order lines made up for the test.
    at = dt.datetime(2025, 8, 10, 2)
    rows = [
        (1, 1, "2025-08-09", "C", "P", "1", "1", "1", "1", "app", "f1.csv", at),   # lag 1: on time
        (2, 1, "2025-08-05", "C", "P", "1", "1", "1", "1", "app", "f1.csv", at),   # lag 5
        (2, 1, "2025-08-05", "C", "P", "1", "1", "1", "1", "app", "f1.csv", at),   # repeated line
        (3, 1, "2025-08-07", "C", "P", "1", "1", "1", "1", "app", "f1.csv", at),   # lag 3
        (4, 1, None, "C", "P", "1", "1", "1", "1", "app", "f2.csv", at),           # no date, no lag
    ]
    got = {r.landing_file: (r.lines, r.late_lines, r.max_lag_days, r.late_dates) for r in reports.late_lines_by_file(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {"f1.csv": (4, 3, 5, 2), "f2.csv": (1, 0, None, 0)}
