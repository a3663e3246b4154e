"""Taxi trips: a stored copy, fares and busiest moments per pickup zip, and a command-line preview.

Command line::

    python -m lakestrata.plans.taxi --catalog spark_catalog --schema dev_bronze [--table trips]

opens the given namespace as the session default and shows the five least trips.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.operators.sequence import with_running_total
from lakestrata.operators.staging import stored
from lakestrata.plans.gold import AMOUNT, exact_sum

TRIP_COLUMNS = ["pickup_time", "dropoff_time", "trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"]
TRIPS_COPY = ("bronze", "trips_copy")
ZONE_FARES = ("gold", "zone_fares")


def copy_trips(store, trips: DataFrame) -> None:
    """Replace the stored copy of the trips with ``trips``, rows and types unchanged."""
    store.overwrite(trips.select(*TRIP_COLUMNS), *TRIPS_COPY)


def zone_fares(trips: DataFrame) -> DataFrame:
    """Total fare per pickup zip; NULL fares are ignored, NULL when a zip has only NULL fares.

    Zip codes are skewed; the sum is combined map-side, so a hot zip costs one
    partial row per task.
    """
    return trips.groupBy("pickup_zip").agg(exact_sum("fare_amount", AMOUNT).alias("total_fare"))


def peak_trips(trips: DataFrame) -> DataFrame:
    """When most trips of each pickup zip were under way at once, and how many.

    A trip counts from its pickup up to, but not including, its dropoff; trips without a later dropoff
    are left out. Starts and ends are first summed up per zip and moment, and moments at which as many
    trips end as start drop out. The running total over the others is the number under way, also for a
    zip whose trips span many tasks.
    """
    valid = trips.filter(F.col("dropoff_time") > F.col("pickup_time"))
    moments = valid.select(
        "pickup_zip", F.inline(F.array(*(F.struct(F.col(c).alias("moment"), F.lit(n).alias("change")) for c, n in (("pickup_time", 1), ("dropoff_time", -1)))))
    )
    changes = moments.groupBy("pickup_zip", "moment").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts"))
    under_way = stored(with_running_total(changes, "pickup_zip", "moment", "change", "under_way"))
    peaks = under_way.groupBy("pickup_zip").agg(
        F.sum("starts").alias("trips"),
        F.max("under_way").alias("peak_trips"),
        F.min_by("moment", F.struct((-F.col("under_way")).alias("n"), "moment")).alias("peak_from"),
    )
    fewer = under_way.filter("change < 0").select(F.col("pickup_zip").alias("zip"), "moment")
    later = peaks.join(fewer, F.col("pickup_zip").eqNullSafe(F.col("zip")) & (F.col("moment") > F.col("peak_from")))
    return later.groupBy("pickup_zip", "trips", "peak_trips", "peak_from").agg(F.min("moment").alias("peak_until"))


def preview(trips: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` least trips by all columns in order, NULLs last (a distributed top-n)."""
    return trips.select(*TRIP_COLUMNS).orderBy(*[F.col(c).asc_nulls_last() for c in TRIP_COLUMNS]).limit(n)


def open_namespace(spark: SparkSession, catalog: str, schema: str) -> None:
    """Make ``catalog.schema`` the session's default namespace."""
    spark.catalog.setCurrentCatalog(catalog)
    spark.catalog.setCurrentDatabase(schema)


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Show the first trips of a namespace's trips table.")
    parser.add_argument("--catalog", required=True)
    parser.add_argument("--schema", required=True)
    parser.add_argument("--table", default="trips")
    parser.add_argument("--rows", type=int, default=5)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Entry point: fails without ``--catalog`` and ``--schema``; shows and returns the preview."""
    args = parse_args(argv)
    spark = spark or SparkSession.builder.getOrCreate()
    open_namespace(spark, args.catalog, args.schema)
    rows = preview(spark.read.table(args.table), args.rows)
    rows.show(args.rows, truncate=False)
    return rows


if __name__ == "__main__":
    main(sys.argv[1:])
