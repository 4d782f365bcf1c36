SELECT * FROM live_rows
UNION ALL
SELECT product_name, sale_price, ingest_timestamp_utc, ecommerce_name FROM price_feed
