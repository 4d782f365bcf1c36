SELECT product_name, sale_price, ingest_timestamp_utc, ecommerce_name
FROM price_feed
WHERE ingest_date = DATE '2025-06-20'
