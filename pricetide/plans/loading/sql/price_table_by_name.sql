WITH backfilled AS (
    SELECT name_key, clean_name, price, shop, seen_at
    FROM (
        SELECT *, false AS is_new FROM after_first_batch
        UNION ALL
        SELECT name_key, clean_name, price, shop, seen_at, true FROM feed
    )
    WHERE name_key IS NOT NULL AND shop IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name_key, shop ORDER BY seen_at DESC, is_new, price, clean_name) = 1
)
SELECT stage, name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM (
    SELECT 'loaded' AS stage, * FROM after_first_batch
    UNION ALL
    SELECT 'backfilled', * FROM backfilled
    UNION ALL
    SELECT 'repaired', * FROM backfilled
    WHERE clean_name IS NOT NULL AND price BETWEEN 0 AND 10000 AND NOT isnan(price)
        AND shop IN ('ecommerce_01', 'ecommerce_02')
)
