SELECT
    strftime(seen_at, '%Y%m%dT%H%M%S') AS batch,
    raw_name AS product_name,
    min(price) AS sale_price,
    stamp AS ingest_timestamp_utc,
    shop AS ecommerce_name
FROM feed
WHERE stamp IN ('2025-06-19 3:03:30', '2025-06-20 3:03:30')
GROUP BY ALL
