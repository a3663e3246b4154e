"""Read policies: row filters and column masks, bound to columns or to column tags.

Policies are transformations applied when a reader queries a table; stored
data and refresh jobs always see every row. The reader's admin status is an
explicit argument. Tags live in a column's metadata under ``tags``, so they
travel with the schema of a scanned table; apply tag policies directly on the
scan, before columns are derived.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TAGS_KEY = "tags"


def row_filter(df: DataFrame, predicate: Column, is_admin: bool) -> DataFrame:
    """Admins see every row; others only rows where ``predicate`` is true (NULL hides the row)."""
    return df if is_admin else df.filter(predicate)


def column_mask(df: DataFrame, column: str, mask: str, is_admin: bool) -> DataFrame:
    """Replace ``column`` with the text ``mask`` on every row, NULLs included, for non-admins."""
    if is_admin:
        return df
    return df.withColumn(column, F.lit(mask).cast(df.schema[column].dataType))


def tag_columns(df: DataFrame, tags: Mapping[str, Iterable[str]]) -> DataFrame:
    """Attach tags to columns, keeping any metadata they already carry."""
    out = df
    for column, names in tags.items():
        meta = dict(out.schema[column].metadata)
        meta[TAGS_KEY] = sorted(set(meta.get(TAGS_KEY, [])) | set(names))
        out = out.withMetadata(column, meta)
    return out


def tagged_columns(df: DataFrame, tag: str) -> list[str]:
    """Names of the columns that carry ``tag``."""
    return [f.name for f in df.schema.fields if tag in (f.metadata or {}).get(TAGS_KEY, [])]


def tag_mask(df: DataFrame, tag: str, mask: str, is_admin: bool) -> DataFrame:
    """Mask every column carrying ``tag`` with ``mask`` for non-admins, in one projection."""
    if is_admin:
        return df
    masked = set(tagged_columns(df, tag))
    return df.select(
        *[
            F.lit(mask).cast(f.dataType).alias(f.name, metadata=f.metadata) if f.name in masked else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def tag_row_filter(df: DataFrame, tag: str, predicate: Callable[[Column], Column], is_admin: bool) -> DataFrame:
    """For non-admins keep rows where ``predicate`` holds for every column carrying ``tag``."""
    if is_admin:
        return df
    cols = tagged_columns(df, tag)
    if not cols:
        return df
    cond = predicate(F.col(cols[0]))
    for c in cols[1:]:
        cond = cond & predicate(F.col(c))
    return df.filter(cond)


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Define a temporary SQL scalar function, e.g. a policy predicate usable from SQL text."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
