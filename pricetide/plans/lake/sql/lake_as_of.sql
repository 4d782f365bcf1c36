WITH chosen AS (
    SELECT max(commit_version) AS as_of
    FROM lake_commits
    WHERE epoch_us(committed_at) <= epoch_us(TIMESTAMP '2025-06-05 08:00:00')
),
live AS (
    SELECT as_of, data_file
    FROM file_actions JOIN chosen ON commit_version <= as_of
    GROUP BY as_of, data_file
    HAVING first(is_add ORDER BY commit_version DESC, is_add DESC)
)
SELECT as_of AS commit_version, product_name, sale_price, ingest_timestamp_utc, ecommerce_name
FROM lake_rows JOIN live USING (data_file)
