import itertools
import math
import random

import numpy as np

from lakestrata.plans.levels import level_runs, revenue_level_shifts


def best_cut(values, shortest):
    n = len(values)
    price = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) * math.log(n)
    found = []
    for runs in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n), runs):
            bounds = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(bounds, bounds[1:])):
                parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
                cost = sum((x - sum(p) / len(p)) ** 2 for p in parts for x in p) + price * len(parts)
                found.append((round(cost, 6), len(parts), bounds[:-1]))
    return min(found)[2]


def test_runs_equal_a_search_through_all_cuts():
    pick = random.Random(2)
    for n in [6, 7, 12, 16, 20] * 12:
        levels = pick.choices([0, 40, 300], k=3)
        values = [levels[3 * k // n] + pick.choice([0, 0, 5, -5, 20]) for k in range(n)]
        assert level_runs(np.array(values, float), 3) == best_cut(values, 3), values
    assert level_runs(np.zeros(50)) == [0] and level_runs(np.array([5.0])) == [0]
    assert level_runs(np.repeat([1e9, 3e9, 2e9], 20) + np.tile([0.0, 1e7], 30)) == [0, 20, 40]


def test_days_without_lines_count_as_zero(spark):
    rows = [("a", f"2025-01-{day:02}", 10.0 + day % 2) for day in range(1, 16)] + [(None, "2025-01-30", 5.0), ("a", None, 99.0)]
    lines = spark.createDataFrame(rows, "category_name string, day string, line_total double").selectExpr("category_name", "date(day) AS order_date", "line_total")
    found = sorted(revenue_level_shifts(lines).collect(), key=lambda r: (r.category_name or '', r.run_number))
    runs = [(r.category_name, r.run_number, str(r.from_date), str(r.to_date)) for r in found]
    assert runs == [(None, 1, "2025-01-01", "2025-01-30"), ("a", 1, "2025-01-01", "2025-01-15"), ("a", 2, "2025-01-16", "2025-01-30")]
    assert found[1].change is None and math.isclose(found[2].change, -found[1].mean_revenue)
    assert revenue_level_shifts(lines.limit(0)).count() == 0
