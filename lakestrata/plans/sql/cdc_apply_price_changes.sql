WITH dedup AS (SELECT DISTINCT * FROM price_changes),
last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) AS rn FROM dedup) WHERE rn = 1
)
SELECT product_id, list_price, brand_code, seq, changed_at FROM last WHERE op != 'DELETE'
