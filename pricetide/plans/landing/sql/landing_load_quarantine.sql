WITH judged AS (
    SELECT
        *,
        CASE
            WHEN NOT has_four THEN 'malformed'
            WHEN NOT well_formed THEN 'bad_price'
            WHEN bad_stamp THEN 'bad_stamp'
            WHEN raw_name IS NULL OR price IS NULL OR stamp IS NULL OR shop IS NULL THEN 'null_value'
            WHEN price < 0 OR price > 10000 THEN 'price_range'
            WHEN shop NOT IN ('ecommerce_01', 'ecommerce_02') THEN 'unknown_shop'
            ELSE 'loaded'
        END AS outcome
    FROM upload_rows
    WHERE is_csv
)
SELECT file_path, line_no, outcome, name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM judged
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT file_path, line_no, outcome FROM judged WHERE outcome <> 'loaded'
