SELECT null_column, name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM (
    SELECT *, unnest([
        CASE WHEN name_key IS NULL THEN 'product_name_sha256' END,
        CASE WHEN clean_name IS NULL THEN 'product_name' END,
        CASE WHEN price IS NULL THEN 'sale_price' END,
        CASE WHEN shop IS NULL THEN 'ecommerce_name' END,
        CASE WHEN seen_at IS NULL THEN 'ingest_timestamp_utc' END
    ]) AS null_column
    FROM stored
)
WHERE null_column IS NOT NULL
