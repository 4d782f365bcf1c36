WITH lacking AS (
    SELECT product_name, ingest_timestamp_utc, ecommerce_name FROM price_feed
    EXCEPT
    SELECT product_name, ingest_timestamp_utc, ecommerce_name FROM live_rows
),
archive AS (
    SELECT ingest_timestamp_utc AS stamp, false AS added FROM live_rows
    UNION ALL
    SELECT ingest_timestamp_utc, true FROM lacking
)
SELECT
    CASE WHEN regexp_full_match(stamp, ' *\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d? *')
        THEN CAST(try_strptime(trim(stamp), '%Y-%m-%d %H:%M:%S') AS DATE) END AS stamp_day,
    count(*) FILTER (NOT added) AS kept_rows,
    count(*) FILTER (added) AS added_rows
FROM archive
GROUP BY ALL
