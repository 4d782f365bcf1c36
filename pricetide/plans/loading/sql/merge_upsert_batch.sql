WITH accepted AS (
    SELECT name_key, clean_name, price, shop, seen_at
    FROM feed LEFT JOIN (SELECT DISTINCT name_key, shop, true AS is_stored FROM stored) USING (name_key, shop)
    WHERE stamp = '2025-06-01 3:03:30'
    QUALIFY is_stored IS NULL OR count(*) OVER (PARTITION BY name_key, shop) = 1
)
SELECT name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM (
    SELECT s.* FROM stored s ANTI JOIN accepted a USING (name_key, shop)
    UNION ALL
    SELECT a.* FROM accepted a LEFT JOIN stored s USING (name_key, shop)
)
