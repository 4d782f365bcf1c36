WITH crawls AS (
    SELECT unnest(if(ingest_date <= DATE '2025-06-20', [1, 2], [2])) AS run_no, raw_name, stamp, shop
    FROM feed
    WHERE stamp IN ('2025-06-19 3:03:30', '2025-06-20 3:03:30')
),
known_actions AS (
    SELECT unnest(if(commit_version < (SELECT max(commit_version) FROM lake_actions), [1, 2], [2])) AS run_no, *
    FROM file_actions
),
live_files AS (
    SELECT run_no, data_file
    FROM known_actions
    GROUP BY run_no, data_file
    HAVING first(is_add ORDER BY commit_version DESC, is_add DESC)
),
published AS (
    SELECT run_no, 'hashed' AS export_name, stamp, raw_name FROM crawls
    UNION ALL
    SELECT run_no, 'deduped', stamp, raw_name FROM (SELECT DISTINCT * FROM crawls)
    UNION ALL
    SELECT run_no, 'lake', ingest_timestamp_utc, product_name FROM lake_rows JOIN live_files USING (data_file)
)
SELECT
    run_no,
    export_name,
    stamp AS ingest_timestamp_utc,
    count(*) AS row_count,
    count(DISTINCT raw_name) AS name_count,
    CAST(coalesce(sum(length(raw_name)), 0) AS BIGINT) AS name_chars
FROM published
GROUP BY ALL
