WITH delivered AS (
    SELECT name_key, shop, ingest_date, seen_at, min(price) AS price FROM offers GROUP BY ALL
)
SELECT
    name_key AS product_name_sha256,
    shop AS ecommerce_name,
    seen_at AS ingest_timestamp_utc,
    price AS sale_price,
    lag(seen_at) OVER listing AS previous_time,
    lag(price) OVER listing AS previous_price
FROM delivered d
WHERE NOT EXISTS (
    SELECT 1 FROM delivered e
    WHERE e.name_key = d.name_key AND e.shop = d.shop AND e.ingest_date < d.ingest_date AND e.seen_at >= d.seen_at
)
WINDOW listing AS (PARTITION BY name_key, shop ORDER BY seen_at)
QUALIFY price <= 0.75::DOUBLE * previous_price
