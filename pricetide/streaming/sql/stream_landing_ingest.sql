SELECT
    file_path,
    count(*) FILTER (accepted) AS accepted_rows,
    count(*) FILTER (NOT accepted) AS quarantined_rows,
    count(DISTINCT name_key) FILTER (accepted) AS product_count,
    max(seen_at) FILTER (accepted) AS newest_time
FROM (SELECT *, well_formed AND NOT bad_stamp AS accepted FROM upload_rows WHERE is_csv)
GROUP BY file_path
