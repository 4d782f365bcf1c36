SELECT
    CAST(row_number() OVER (
        ORDER BY ingest_date, file_name, product_name, sale_price, ingest_timestamp_utc, ecommerce_name
    ) AS INTEGER) AS row_no,
    sha256(product_name) AS product_name_sha256,
    product_name,
    sale_price,
    ingest_timestamp_utc,
    ecommerce_name
FROM price_feed
QUALIFY row_no <= 5
