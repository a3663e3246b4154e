SELECT order_id, item_seq, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT (dt, customer_id, product_id, quantity, unit_price, discount_pct, tax_amount, channel)) AS BIGINT) AS versions,
    CAST(count(DISTINCT landing_file) AS BIGINT) AS files
FROM order_items_raw WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
GROUP BY order_id, item_seq HAVING count(*) > 1
