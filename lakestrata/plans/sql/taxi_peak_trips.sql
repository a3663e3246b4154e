WITH trips AS (
    SELECT pickup_zip, pickup_time, dropoff_time FROM taxi_trips WHERE dropoff_time > pickup_time
),
moments AS (
    SELECT pickup_zip, moment, sum(change) AS change FROM (
        SELECT pickup_zip, pickup_time AS moment, 1 AS change FROM trips
        UNION ALL SELECT pickup_zip, dropoff_time, -1 FROM trips) GROUP BY ALL
),
under_way AS (
    SELECT *, sum(change) OVER (PARTITION BY pickup_zip ORDER BY moment) AS n FROM moments
),
peaks AS (
    SELECT pickup_zip, max(n) AS n FROM under_way GROUP BY ALL
),
begun AS (
    SELECT u.pickup_zip, u.n, min(u.moment) AS peak_from FROM under_way u JOIN peaks p
        ON u.pickup_zip IS NOT DISTINCT FROM p.pickup_zip AND u.n = p.n GROUP BY ALL
)
SELECT b.pickup_zip, (SELECT count(*) FROM trips t WHERE t.pickup_zip IS NOT DISTINCT FROM b.pickup_zip) AS trips,
    CAST(b.n AS BIGINT) AS peak_trips, b.peak_from, min(u.moment) AS peak_until
FROM begun b JOIN under_way u ON u.pickup_zip IS NOT DISTINCT FROM b.pickup_zip AND u.moment > b.peak_from AND u.n < b.n
GROUP BY ALL
