WITH bounds AS (SELECT min(changed_at) AS lo, max(changed_at) AS hi FROM price_changes),
dedup AS (SELECT DISTINCT * FROM price_changes WHERE changed_at <= (SELECT lo + (hi - lo) / 2 FROM bounds)),
last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) AS rn FROM dedup) WHERE rn = 1
)
SELECT product_id, list_price, brand_code, seq, changed_at FROM last WHERE op != 'DELETE'
