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
    SELECT *, CAST(round(CAST(CAST(q_int AS DECIMAL(10,0)) * p_dec AS DECIMAL(22,4)) * (1 - d_dec) + t_dec, 2) AS DECIMAL(18,2)) AS total
    FROM parsed
    WHERE order_id IS NOT NULL AND item_seq IS NOT NULL AND q_int IS NOT NULL AND p_dbl IS NOT NULL
      AND d_dec IS NOT NULL AND t_dbl IS NOT NULL
),
per_load AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, item_seq, landed_at, landing_file ORDER BY dt ASC NULLS LAST,
            customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
            discount_pct ASC NULLS LAST, tax_amount ASC NULLS LAST, channel ASC NULLS LAST) AS rn
        FROM kept) WHERE rn = 1
),
ordered AS (
    SELECT landing_file, total - lag(total) OVER w AS delta, lag(landing_file) OVER w IS NOT NULL AS revises
    FROM per_load WINDOW w AS (PARTITION BY order_id, item_seq ORDER BY landed_at ASC NULLS FIRST, landing_file ASC NULLS FIRST)
)
SELECT landing_file, CAST(count(*) AS BIGINT) AS revised_lines, CAST(sum(delta) AS DOUBLE) AS revenue_delta
FROM ordered WHERE revises GROUP BY landing_file
