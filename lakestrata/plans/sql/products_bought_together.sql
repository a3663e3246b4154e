WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN try_cast(trim(quantity) AS INTEGER) END AS q_int,
        try_cast(regexp_replace(unit_price, '[^0-9.-]', '', 'g') AS DOUBLE) AS p_dbl,
        try_cast(regexp_replace(regexp_replace(discount_pct, '%', '', 'g'), '[^0-9.-]', '', 'g') AS DECIMAL(10,4)) * 0.01 AS d_dec,
        try_cast(regexp_replace(tax_amount, '[^0-9.-]', '', 'g') AS DOUBLE) AS t_dbl,
        try_cast(regexp_replace(unit_price, '[^0-9.-]', '', 'g') AS DECIMAL(20,4)) AS p_dec,
        try_cast(regexp_replace(tax_amount, '[^0-9.-]', '', 'g') AS DECIMAL(20,4)) AS t_dec
    FROM order_items_raw
),
kept AS (
    SELECT * FROM parsed
    WHERE order_id IS NOT NULL AND item_seq IS NOT NULL AND q_int IS NOT NULL AND p_dbl IS NOT NULL
      AND d_dec IS NOT NULL AND t_dbl IS NOT NULL
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, item_seq ORDER BY landed_at DESC NULLS LAST,
            landing_file DESC NULLS LAST, dt ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
            quantity ASC NULLS LAST, unit_price ASC NULLS LAST, discount_pct ASC NULLS LAST, tax_amount ASC NULLS LAST,
            channel ASC NULLS LAST) AS rn
        FROM kept) WHERE rn = 1
),
baskets AS (SELECT DISTINCT order_id, product_id FROM latest WHERE product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
shared AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
tied AS (
    SELECT s.*, shared_orders / (a.orders + b.orders - shared_orders) AS similarity
    FROM shared s JOIN orders a ON s.product_id = a.product_id JOIN orders b ON s.partner_id = b.product_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, partner_id) AS INTEGER) AS partner_rank FROM tied
)
SELECT product_id, partner_rank, partner_id, shared_orders, similarity FROM ranked WHERE partner_rank <= 5
