SELECT name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM feed
WHERE seen_at > (SELECT max(seen_at) FROM stored)
