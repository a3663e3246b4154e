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
flagged AS (SELECT *, CASE
            WHEN order_id IS NULL OR item_seq IS NULL THEN 'key'
            WHEN q_int IS NULL THEN 'quantity'
            WHEN p_dbl IS NULL THEN 'unit_price'
            WHEN d_dec IS NULL THEN 'discount_pct'
            WHEN t_dbl IS NULL THEN 'tax_amount'
        END AS reason FROM parsed),
totals AS (
    SELECT CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_rows
    FROM flagged
),
keys AS (SELECT CAST(count(*) AS BIGINT) AS silver_rows FROM (SELECT DISTINCT order_id, item_seq FROM flagged WHERE reason IS NULL))
SELECT bronze_rows, rejected_rows, bronze_rows - rejected_rows AS kept_rows, silver_rows,
    bronze_rows - rejected_rows - silver_rows AS superseded_rows
FROM totals, keys
