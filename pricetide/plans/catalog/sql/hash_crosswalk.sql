SELECT
    sha256(raw_name) AS raw_hash,
    raw_name AS product_name,
    name_key,
    count(*) AS row_count,
    min(ingest_date) AS first_date,
    max(ingest_date) AS last_date,
    coalesce(name_key IN (SELECT name_key FROM stored), false) AS is_stored
FROM feed
WHERE raw_name IS NOT NULL
GROUP BY raw_name, name_key
