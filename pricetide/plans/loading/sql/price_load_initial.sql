SELECT name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM feed
WHERE ingest_date = DATE '2025-06-20'
    AND ingest_date NOT IN (SELECT ingest_date FROM feed WHERE bad_stamp)
