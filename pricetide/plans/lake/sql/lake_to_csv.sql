SELECT product_name, sale_price, ingest_timestamp_utc, ecommerce_name
FROM lake_rows
WHERE data_file IN (SELECT data_file FROM committed_files)
    AND (
        SELECT max(commit_version) - min(commit_version) + 1 = count(*)
            AND coalesce(arg_max(min_reader_version, commit_version), 1) <= 1
        FROM lake_commits
    )
