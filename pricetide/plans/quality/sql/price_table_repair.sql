SELECT name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM stored
WHERE name_key IS NOT NULL AND clean_name IS NOT NULL AND seen_at IS NOT NULL
    AND price BETWEEN 0 AND 10000 AND NOT isnan(price)
    AND shop IN ('ecommerce_01', 'ecommerce_02')
QUALIFY row_number() OVER (PARTITION BY name_key, shop ORDER BY seen_at DESC, price, clean_name) = 1
