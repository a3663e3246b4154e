"""Finds the days on which a category's daily revenue moved to a new level."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.plans.gold import exact_sum

SHORTEST_RUN = 7


def level_runs(values: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where to cut a series into runs of about one level: the first position of each run.

    The cut has the least sum of squared distances from each run's mean, plus a price for every run
    that grows with the noise between successive days. Ties go to fewer runs, then to earlier cuts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    price = float(np.mean(np.diff(values) ** 2)) * math.log(n)
    x = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))
    slack = 1e-9 * (squares[-1] + price)
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    for end in range(shortest, n + 1):
        begins = np.array([0, *range(shortest, end - shortest + 1)])
        inner = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        cost = np.array([best[b][0] for b in begins]) + np.maximum(inner, 0) + price
        tied = begins[cost <= cost.min() + slack]
        cuts = min(([*best[b][1], int(b)] for b in tied), key=lambda c: (len(c), c))
        best[end] = (float(cost[np.searchsorted(begins, cuts[-1])]), cuts)
    return best[n][1]


def revenue_level_shifts(silver_lines: DataFrame) -> DataFrame:
    """The runs of days on which each category's daily revenue stayed at one level, with the change from run to run.

    Every category has a value for each day between the first and the last order date of all lines, 0 where
    it sold nothing. Revenue is summed up per day first, so one task gets no more than the days of a category.
    """
    daily = silver_lines.filter(F.col("order_date").isNotNull()).groupBy("category_name", "order_date").agg(exact_sum("line_total").alias("revenue"))
    bounds = silver_lines.agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))

    def cut(table: pa.Table) -> pa.Table:
        first, last = table.column("first_day")[0].as_py(), table.column("last_day")[0].as_py()
        day = np.array([(d - first).days for d in table.column("order_date").to_pylist()])
        values = np.zeros((last - first).days + 1)
        values[day] = table.column("revenue").to_numpy()
        begins = level_runs(values)
        ends = [*begins[1:], len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(begins, ends, strict=True)]
        days = np.datetime64(first) + np.arange(len(values))
        return pa.table({
            "category_name": pa.array([table.column("category_name")[0].as_py()] * len(begins), pa.string()),
            "run_number": pa.array(range(1, len(begins) + 1), pa.int32()),
            "from_date": pa.array(days[begins]),
            "to_date": pa.array(days[np.array(ends) - 1]),
            "mean_revenue": means,
            "change": pa.array([None, *np.diff(means).tolist()], pa.float64()),
        })

    # The bounds are one row.
    grouped = daily.join(F.broadcast(bounds)).groupBy("category_name")
    return grouped.applyInArrow(cut, "category_name string, run_number int, from_date date, to_date date, mean_revenue double, change double")
