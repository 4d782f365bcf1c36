SELECT name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc, origin
FROM (
    SELECT *, 'stored' AS origin FROM stored
    UNION ALL
    SELECT name_key, clean_name, price, shop, seen_at, 'feed' FROM feed
)
WHERE name_key IS NOT NULL AND shop IS NOT NULL AND seen_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name_key, shop ORDER BY seen_at DESC, origin DESC, price, clean_name) = 1
