WITH clean_orders AS (
    SELECT order_id, customer_id, amount, status, order_time FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_time DESC NULLS LAST, amount DESC NULLS LAST,
            status ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn
        FROM shop_orders_raw) WHERE rn = 1 AND amount > 0
)
SELECT * FROM clean_orders
