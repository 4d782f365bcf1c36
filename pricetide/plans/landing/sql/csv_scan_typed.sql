SELECT file_path, raw_name AS product_name, price AS sale_price, stamp AS ingest_timestamp_utc, shop AS ecommerce_name
FROM upload_rows
WHERE is_csv AND file_path NOT IN (SELECT file_path FROM upload_rows WHERE NOT well_formed)
