SELECT pickup_time, dropoff_time, trip_distance, fare_amount, pickup_zip, dropoff_zip FROM taxi_trips
