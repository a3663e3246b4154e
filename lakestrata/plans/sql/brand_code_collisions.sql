SELECT code AS brand_code, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(DISTINCT brand_code) AS BIGINT) AS raw_codes,
    CAST(count(DISTINCT trim(brand_name)) AS BIGINT) AS names
FROM (SELECT lower(regexp_replace(trim(brand_code), '[^A-Za-z0-9]', '', 'g')) AS code, brand_code, brand_name FROM brands_raw)
WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
