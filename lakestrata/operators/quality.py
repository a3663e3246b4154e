"""Data-quality operators: required columns, expectations, reject reasons and defect profiles.

Counts are gathered in one aggregation pass each, never by re-counting the
input per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_null_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``required`` is NULL."""
    return df.na.drop(how="any", subset=list(required))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose failure condition is true, else NULL."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in checks])


def expect_warn(df: DataFrame, name: str, rule: Column) -> int:
    """Count rows where ``rule`` is false (NULL is not a violation), print a warning, keep all rows."""
    violations = df.agg(F.count_if(~rule).alias("n")).first()["n"] or 0
    if violations:
        print(f"WARNING: expectation {name}: {violations} rows violate the rule (kept)")
    return violations


def expect_drop(df: DataFrame, name: str, rule: Column) -> tuple[DataFrame, DataFrame]:
    """Keep only rows where ``rule`` is true (NULL fails) and describe what the rule did.

    Returns the kept rows and a one-row DataFrame ``rule_name, checked_rows,
    dropped_rows, kept_rows``; both are lazy.
    """
    passed = F.coalesce(rule, F.lit(False))
    kept = df.filter(passed)
    stats = df.agg(
        F.lit(name).alias("rule_name"),
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(~passed).alias("dropped_rows"),
        F.count_if(passed).alias("kept_rows"),
    )
    return kept, stats


def defect_profile(df: DataFrame, parsed: Mapping[str, Column]) -> DataFrame:
    """Per column: total rows, NULL raw values and non-null raw values whose parse is NULL.

    ``parsed`` maps a raw column name to its parse expression. One pass over
    ``df`` computes every count; the result has one row per column, in the
    mapping's order.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, (name, parse) in enumerate(parsed.items()):
        raw = F.col(name)
        aggs.append(F.count_if(raw.isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(raw.isNotNull() & parse.isNull()).alias(f"u{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', n{i}, u{i}" for i, name in enumerate(parsed))
    return wide.selectExpr(
        "total_rows", f"stack({len(parsed)}, {pairs}) as (column_name, null_rows, unparseable_rows)"
    ).select("column_name", "total_rows", "null_rows", "unparseable_rows")


def load_report(df: DataFrame, rejected: Column, keys: Sequence[str]) -> DataFrame:
    """One-row report of a keyed load: rows read, rejected, kept, distinct kept keys, superseded.

    Rows are first counted per key (with map-side partial counts, so a hot
    key never lands whole in one task), then the per-key counts are summed.
    """
    per_key = df.groupBy(*keys, rejected.alias("_rejected")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").alias("bronze_rows"),
        F.coalesce(F.sum(F.when(F.col("_rejected"), F.col("_n"))), F.lit(0)).alias("rejected_rows"),
        F.count_if(~F.col("_rejected")).alias("silver_rows"),
    ).select(
        F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        (F.coalesce(F.col("bronze_rows"), F.lit(0)) - F.col("rejected_rows")).cast("bigint").alias("kept_rows"),
        F.col("silver_rows").cast("bigint").alias("silver_rows"),
        (F.coalesce(F.col("bronze_rows"), F.lit(0)) - F.col("rejected_rows") - F.col("silver_rows")).cast("bigint").alias("superseded_rows"),
    )
