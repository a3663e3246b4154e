SELECT pickup_time, dropoff_time, trip_distance, fare_amount, pickup_zip, dropoff_zip FROM taxi_trips
ORDER BY pickup_time NULLS LAST, dropoff_time NULLS LAST, trip_distance NULLS LAST, fare_amount NULLS LAST,
    pickup_zip NULLS LAST, dropoff_zip NULLS LAST
LIMIT 5
