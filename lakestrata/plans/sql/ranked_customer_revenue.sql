WITH clean_orders AS (
    SELECT order_id, customer_id, amount, status, order_time FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_time DESC NULLS LAST, amount DESC NULLS LAST,
            status ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn
        FROM shop_orders_raw) WHERE rn = 1 AND amount > 0
),
per_customer AS (SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue FROM clean_orders GROUP BY customer_id)
SELECT customer_id, revenue, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM per_customer ORDER BY revenue DESC NULLS LAST, customer_id
