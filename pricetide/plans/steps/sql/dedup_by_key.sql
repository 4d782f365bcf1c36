SELECT product_name, min(sale_price) AS sale_price, ingest_timestamp_utc, ecommerce_name FROM price_feed GROUP BY ALL
