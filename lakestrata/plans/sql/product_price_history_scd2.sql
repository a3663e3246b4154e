WITH dedup AS (SELECT DISTINCT * FROM price_changes),
walked AS (
    SELECT *, lag(op) OVER w AS prev_op, lag(list_price) OVER w AS prev_price, lag(brand_code) OVER w AS prev_brand
    FROM dedup WINDOW w AS (PARTITION BY product_id ORDER BY seq)
),
events AS (
    SELECT *, op != 'DELETE' AND (prev_op IS NULL OR prev_op = 'DELETE' OR list_price IS DISTINCT FROM prev_price
        OR brand_code IS DISTINCT FROM prev_brand) AS opens
    FROM walked
),
kept AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY product_id ORDER BY seq) AS closed_at FROM events WHERE opens OR op = 'DELETE'
)
SELECT product_id, list_price, brand_code, changed_at AS __START_AT, closed_at AS __END_AT, seq AS start_seq FROM kept WHERE opens
