SELECT CAST(row_number() OVER (ORDER BY name_key, clean_name, price, shop, seen_at) AS INTEGER) AS row_no,
    name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM stored
QUALIFY row_no <= 5
