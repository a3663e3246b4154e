import pytest

from lakestrata.jobs import raw_table
from lakestrata.plans import taxi


def test_cli_requires_namespace(spark):
    with pytest.raises(SystemExit):
        taxi.main(["--catalog", "spark_catalog"], spark=spark)
    with pytest.raises(SystemExit):
        taxi.main(["--schema", "x"], spark=spark)


def test_cli_opens_namespace_and_shows_five(spark, store, small_dir):
    store.overwrite(raw_table(spark, small_dir, "taxi_trips"), "bronze", "trips")
    rows = taxi.main(["--catalog", "spark_catalog", "--schema", f"{store.env}_bronze"], spark=spark).collect()
    assert len(rows) == 5
    assert spark.catalog.currentDatabase() == f"{store.env}_bronze"
    assert [r.pickup_time for r in rows] == sorted(r.pickup_time for r in rows)


def test_zone_fares_keep_all_null_zips(spark):
    trips = spark.createDataFrame(
        [(None, None, 1.0, None, 1, 2), (None, None, 1.0, None, 1, 2), (None, None, 1.0, -3.0, 2, 2), (None, None, 1.0, 5.0, 2, 2), (None, None, 1.0, 1.0, None, 1)],
        "pickup_time timestamp_ntz, dropoff_time timestamp_ntz, trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int",
    )
    assert {r.pickup_zip: r.total_fare for r in taxi.zone_fares(trips).collect()} == {1: None, 2: 2.0, None: 1.0}
