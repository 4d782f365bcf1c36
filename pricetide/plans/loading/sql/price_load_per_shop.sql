WITH batch AS (
    SELECT name_key, clean_name, price, shop, seen_at
    FROM feed f
    WHERE ingest_date = DATE '2025-06-01'
        AND raw_name IS NOT NULL AND shop IS NOT NULL AND seen_at IS NOT NULL
        AND coalesce(seen_at > (SELECT max(s.seen_at) FROM stored s WHERE s.shop = f.shop), true)
    QUALIFY row_number() OVER (PARTITION BY name_key, shop ORDER BY seen_at DESC, price, clean_name) = 1
)
SELECT name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM (
    SELECT s.* FROM stored s ANTI JOIN batch b USING (name_key, shop)
    UNION ALL
    SELECT b.* FROM batch b LEFT JOIN stored s USING (name_key, shop)
)
