SELECT product_name, sale_price, ingest_timestamp_utc, ecommerce_name, ingest_date
FROM price_feed
QUALIFY row_number() OVER (
    PARTITION BY product_name, ingest_timestamp_utc, ecommerce_name ORDER BY ingest_date, sale_price
) = 1
