WITH silver_date AS (
    SELECT date, CAST(strptime(date, '%d-%m-%Y') AS DATE) AS order_date, CAST(trim(year) AS INTEGER) AS year,
        upper(trim(day_name)) AS day_name, CAST(trim(quarter) AS INTEGER) AS quarter,
        CAST(trim(week_of_year) AS INTEGER) AS week_of_year
    FROM dates_raw
)
SELECT 'valid_week' AS rule_name, CAST(count(*) AS BIGINT) AS checked_rows,
    CAST(count(*) FILTER (WHERE NOT coalesce(week_of_year BETWEEN 1 AND 53, false)) AS BIGINT) AS dropped_rows,
    CAST(count(*) FILTER (WHERE coalesce(week_of_year BETWEEN 1 AND 53, false)) AS BIGINT) AS kept_rows
FROM silver_date
