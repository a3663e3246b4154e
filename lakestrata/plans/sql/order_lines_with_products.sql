WITH b_clean AS (
    SELECT lower(regexp_replace(trim(brand_code), '[^A-Za-z0-9]', '', 'g')) AS brand_code,
           trim(brand_name) AS brand_name, lower(trim(category_code)) AS category_code
    FROM brands_raw
),
silver_brands AS (
    SELECT brand_code, brand_name, category_code FROM (
        SELECT *, row_number() OVER (PARTITION BY brand_code ORDER BY brand_name ASC NULLS LAST, category_code ASC NULLS LAST) AS rn
        FROM b_clean) WHERE rn = 1
),
c_clean AS (
    SELECT lower(trim(category_code)) AS category_code, trim(category_name) AS category_name FROM categories_raw
),
silver_category AS (
    SELECT category_code, category_name FROM (
        SELECT *, row_number() OVER (PARTITION BY category_code ORDER BY category_name ASC NULLS LAST) AS rn
        FROM c_clean) WHERE rn = 1
),
p_clean AS (
    SELECT product_id, product_name, lower(trim(brand_code)) AS brand_code, lower(trim(category_code)) AS category_code,
        CAST(regexp_replace(weight_grams, '[^0-9.]', '', 'g') AS DOUBLE) AS weight_grams,
        CAST(replace(length_cm, ',', '.') AS DOUBLE) AS length_cm,
        CAST(replace(width_cm, ',', '.') AS DOUBLE) AS width_cm,
        CAST(replace(height_cm, ',', '.') AS DOUBLE) AS height_cm,
        CAST(trim(rating_count) AS INTEGER) AS rating_count,
        description
    FROM products_raw
),
silver_products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST, brand_code ASC NULLS LAST,
            category_code ASC NULLS LAST, weight_grams ASC NULLS LAST, length_cm ASC NULLS LAST, width_cm ASC NULLS LAST,
            height_cm ASC NULLS LAST, rating_count ASC NULLS LAST, description ASC NULLS LAST) AS rn
        FROM p_clean) WHERE rn = 1
)
SELECT o.order_id, o.item_seq, o.product_id, o.landing_file, p.brand_code, p.category_code
FROM order_items_raw o JOIN silver_products p ON o.product_id = p.product_id
