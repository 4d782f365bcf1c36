SELECT product_name, sale_price, ingest_timestamp_utc, ecommerce_name
FROM lake_rows
WHERE data_file IN (SELECT data_file FROM committed_files)
