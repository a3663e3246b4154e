"""Raw exports: declared schemas, Parquet export folders and header CSV files.

An *export folder* holds one Parquet dataset per raw table, named
``{table}.parquet``. The same tables can also arrive as header CSV files; CSV
is read with a declared or header-derived all-string schema and written with
whitespace kept exactly, so padded values survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


# Declared schemas of the raw exports, in source column order.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "order_items_raw": T.StructType(
        [T.StructField("order_id", T.LongType()), T.StructField("item_seq", T.IntegerType())]
        + _strings("dt", "customer_id", "product_id", "quantity", "unit_price", "discount_pct", "tax_amount", "channel", "landing_file")
        + [T.StructField("landed_at", T.TimestampNTZType())]
    ),
    "products_raw": T.StructType(
        _strings("product_id", "product_name", "brand_code", "category_code", "weight_grams", "length_cm", "width_cm", "height_cm", "rating_count", "description")
    ),
    "customers_raw": T.StructType(_strings("customer_id", "phone", "email", "city", "signup_date")),
    "brands_raw": T.StructType(_strings("brand_code", "brand_name", "category_code")),
    "categories_raw": T.StructType(_strings("category_code", "category_name")),
    "dates_raw": T.StructType(_strings("date", "year", "day_name", "quarter", "week_of_year")),
    "shop_orders_raw": T.StructType(
        [T.StructField("order_id", T.LongType()), T.StructField("customer_id", _S), T.StructField("amount", T.DoubleType()),
         T.StructField("status", _S), T.StructField("order_time", T.TimestampNTZType())]
    ),
    "price_changes": T.StructType(
        [T.StructField("product_id", _S), T.StructField("op", _S), T.StructField("seq", T.LongType()),
         T.StructField("changed_at", T.TimestampNTZType()), T.StructField("list_price", T.DoubleType()),
         T.StructField("brand_code", _S)]
    ),
    "taxi_trips": T.StructType(
        [T.StructField("pickup_time", T.TimestampNTZType()), T.StructField("dropoff_time", T.TimestampNTZType()),
         T.StructField("trip_distance", T.DoubleType()), T.StructField("fare_amount", T.DoubleType()),
         T.StructField("pickup_zip", T.IntegerType()), T.StructField("dropoff_zip", T.IntegerType())]
    ),
    "audit_log": T.StructType(
        [T.StructField("event_id", T.LongType()), T.StructField("event_time", T.TimestampNTZType()),
         T.StructField("received_at", T.TimestampNTZType()), T.StructField("action_name", _S),
         T.StructField("user_name", _S), T.StructField("object_name", _S), T.StructField("status_code", T.IntegerType())]
    ),
}

# Options that keep CSV text as it is: no trimming on write or read, NULL as an empty
# field and an empty string as a quoted empty field. Readers that see no difference
# between the two, as Spark's, read both as NULL.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
}


def export_path(folder: str, table: str) -> str:
    """Location of one raw table inside an export folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw export table, projected to its declared columns in source order.

    Only the declared columns are selected, so Parquet reads nothing else.
    """
    df = spark.read.parquet(export_path(folder, table))
    schema = EXPORT_SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read header CSV exactly as exported: every column text, spaces kept, empty fields NULL.

    Without a schema, column names come from the header and all columns are
    strings (no inference). A header-only file gives an empty DataFrame.
    ``multi_line`` keeps quoted line breaks inside their field, at the price
    that one task reads each file whole.
    """
    reader = spark.read.options(**CSV_TEXT_OPTIONS).option("emptyValue", "").option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_header_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows as header CSV, columns in DataFrame order, text values unchanged.

    ``single_file`` gathers the output into one file; use it only for data of a
    known small size (one export or one landing file).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_TEXT_OPTIONS).csv(path)
