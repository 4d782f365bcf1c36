WITH uploads AS (
    SELECT
        file_path,
        is_csv,
        list(line_text ORDER BY line_no) AS content,
        bool_or(line_no = 1 AND fields IS NOT DISTINCT FROM
            ['product_name', 'sale_price', 'ingest_timestamp_utc', 'ecommerce_name']) AS header_ok
    FROM upload_lines
    GROUP BY file_path, is_csv
),
findings AS (
    SELECT
        file_path,
        count(*) AS data_lines,
        count(*) FILTER (NOT well_formed) AS malformed_lines,
        count(*) FILTER (
            well_formed AND strftime(seen_at, '%Y%m%dT%H%M%S') <> regexp_extract_all(file_path, '\d{8}T\d{6}')[-1]
        ) AS off_batch_lines
    FROM upload_rows
    GROUP BY file_path
)
SELECT
    file_path,
    is_csv,
    header_ok,
    coalesce(data_lines, 0) AS data_lines,
    coalesce(malformed_lines, 0) AS malformed_lines,
    coalesce(off_batch_lines, 0) AS off_batch_lines,
    nullif(min(file_path) OVER (PARTITION BY content), file_path) AS copy_of
FROM uploads LEFT JOIN findings USING (file_path)
