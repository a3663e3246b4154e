WITH silver_date AS (
    SELECT date, CAST(strptime(date, '%d-%m-%Y') AS DATE) AS order_date, CAST(trim(year) AS INTEGER) AS year,
        upper(trim(day_name)) AS day_name, CAST(trim(quarter) AS INTEGER) AS quarter,
        CAST(trim(week_of_year) AS INTEGER) AS week_of_year
    FROM dates_raw
)
SELECT order_date, CAST(count(*) AS BIGINT) AS raw_rows,
    CAST(count(DISTINCT (day_name, quarter, year, week_of_year)) AS BIGINT) AS variants,
    CAST(count(*) FILTER (WHERE day_name = upper(dayname(order_date)) AND quarter = quarter(order_date)) AS BIGINT) AS calendar_match
FROM silver_date WHERE order_date IS NOT NULL GROUP BY order_date HAVING count(*) > 1
