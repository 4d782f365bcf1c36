WITH headers AS (
    SELECT file_path, fields AS header
    FROM upload_lines
    WHERE is_csv AND line_no = 1
        AND list_sort(fields) = ['ecommerce_name', 'ingest_timestamp_utc', 'product_name', 'sale_price']
)
SELECT
    file_path,
    fields[list_position(header, 'product_name')] AS product_name,
    TRY_CAST(fields[list_position(header, 'sale_price')] AS DOUBLE) AS sale_price,
    fields[list_position(header, 'ingest_timestamp_utc')] AS ingest_timestamp_utc,
    fields[list_position(header, 'ecommerce_name')] AS ecommerce_name
FROM upload_lines JOIN headers USING (file_path)
WHERE is_data AND len(fields) = 4
    AND coalesce(regexp_full_match(fields[list_position(header, 'sale_price')], '-?\d+(\.\d+)?'), true)
