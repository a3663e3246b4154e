"""Bounded-error aggregates: distinct counts and quantiles per group.

Both are mergeable sketches (HyperLogLog and Greenwald-Khanna summaries)
that Spark builds map-side and merges after the shuffle, so a hot group costs
one small sketch per task instead of all of its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the distinct-count sketch's registers: relative standard deviation below 1%,
# and exact counts for small groups, whose values the sketch lists one by one.
DISTINCT_LOG2_SIZE = 14
# Quantile summaries keep rank error below 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: str, count_name: str, rows_name: str) -> DataFrame:
    """Per group: exact row count and an estimate of distinct non-null ``value``, in one pass."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(DISTINCT_LOG2_SIZE))), F.lit(0)).cast("bigint").alias(count_name),
    )


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float], names: Sequence[str], rows_name: str) -> DataFrame:
    """Per group: exact row count and ``value`` at each quantile within a small rank error.

    Each result is a value present in the group: the smallest with at least
    ``q * rows`` values at or below it, up to the summary's rank error.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(*keys, rows_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
