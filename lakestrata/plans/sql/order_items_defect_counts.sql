WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN try_cast(trim(quantity) AS INTEGER) END AS q_int,
        try_cast(regexp_replace(unit_price, '[^0-9.-]', '', 'g') AS DOUBLE) AS p_dbl,
        try_cast(regexp_replace(regexp_replace(discount_pct, '%', '', 'g'), '[^0-9.-]', '', 'g') AS DECIMAL(10,4)) * 0.01 AS d_dec,
        try_cast(regexp_replace(tax_amount, '[^0-9.-]', '', 'g') AS DOUBLE) AS t_dbl,
        try_cast(regexp_replace(unit_price, '[^0-9.-]', '', 'g') AS DECIMAL(20,4)) AS p_dec,
        try_cast(regexp_replace(tax_amount, '[^0-9.-]', '', 'g') AS DECIMAL(20,4)) AS t_dec
    FROM order_items_raw
)
SELECT 'quantity' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_rows,
    CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND q_int IS NULL) AS BIGINT) AS unparseable_rows FROM parsed
UNION ALL SELECT 'unit_price', count(*), count(*) FILTER (WHERE unit_price IS NULL),
    count(*) FILTER (WHERE unit_price IS NOT NULL AND p_dbl IS NULL) FROM parsed
UNION ALL SELECT 'discount_pct', count(*), count(*) FILTER (WHERE discount_pct IS NULL),
    count(*) FILTER (WHERE discount_pct IS NOT NULL AND d_dec IS NULL) FROM parsed
UNION ALL SELECT 'tax_amount', count(*), count(*) FILTER (WHERE tax_amount IS NULL),
    count(*) FILTER (WHERE tax_amount IS NOT NULL AND t_dbl IS NULL) FROM parsed
