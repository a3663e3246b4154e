WITH lagged AS (
    SELECT landing_file, dt, date_diff('day', try_strptime(dt, '%Y-%m-%d')::DATE, CAST(landed_at AS DATE)) AS lag
    FROM order_items_raw
)
SELECT landing_file, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE lag > 1) AS BIGINT) AS late_lines,
    CAST(max(lag) AS INTEGER) AS max_lag_days, CAST(count(DISTINCT dt) FILTER (WHERE lag > 1) AS BIGINT) AS late_dates
FROM lagged GROUP BY landing_file
