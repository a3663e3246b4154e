WITH bounds AS (SELECT min(changed_at) AS lo, max(changed_at) AS hi FROM price_changes),
old_state_dedup AS (SELECT DISTINCT * FROM price_changes WHERE changed_at <= (SELECT lo + (hi - lo) * (1 / 3) FROM bounds)),
old_state AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) AS rn FROM old_state_dedup)
    WHERE rn = 1 AND op != 'DELETE'
),
new_state_dedup AS (SELECT DISTINCT * FROM price_changes WHERE changed_at <= (SELECT lo + (hi - lo) * (2 / 3) FROM bounds)),
new_state AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) AS rn FROM new_state_dedup)
    WHERE rn = 1 AND op != 'DELETE'
)
SELECT coalesce(o.product_id, n.product_id) AS product_id,
    CASE WHEN o.product_id IS NULL THEN 'insert' WHEN n.product_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.list_price AS old_list_price, n.list_price AS new_list_price, o.brand_code AS old_brand_code, n.brand_code AS new_brand_code
FROM old_state o FULL OUTER JOIN new_state n ON o.product_id = n.product_id
WHERE o.product_id IS NULL OR n.product_id IS NULL OR o.list_price IS DISTINCT FROM n.list_price
    OR o.brand_code IS DISTINCT FROM n.brand_code
