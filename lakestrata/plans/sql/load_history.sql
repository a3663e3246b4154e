SELECT landing_file, landed_at, CAST(row_number() OVER (ORDER BY landed_at, landing_file) AS INTEGER) AS load_number,
    rows, orders
FROM (SELECT landing_file, min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows,
        CAST(count(DISTINCT order_id) AS BIGINT) AS orders
      FROM order_items_raw GROUP BY landing_file)
