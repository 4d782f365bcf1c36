SELECT name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM feed
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY seen_at DESC, shop, price, clean_name) = 1
