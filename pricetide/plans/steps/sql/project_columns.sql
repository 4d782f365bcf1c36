SELECT sha256(product_name) AS product_name_sha256, product_name, sale_price, ingest_timestamp_utc, ecommerce_name
FROM price_feed
