SELECT pickup_zip, CAST(sum(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_fare FROM taxi_trips GROUP BY pickup_zip
