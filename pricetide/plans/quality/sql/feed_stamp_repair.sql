WITH judged AS (
    SELECT
        *,
        try_strptime(regexp_extract(file_name, '(\d{8}T\d{6})\.csv$', 1), '%Y%m%dT%H%M%S') AS file_time,
        CASE
            WHEN stamp IS NULL THEN 'missing'
            WHEN bad_stamp THEN 'unreadable'
            WHEN CAST(seen_at AS DATE) > ingest_date THEN 'future'
        END AS fault,
        CASE
            WHEN fault IS NULL THEN 'kept'
            WHEN CAST(file_time AS DATE) <= ingest_date AND year(file_time) > 0 THEN 'repaired'
            ELSE 'quarantined'
        END AS outcome
    FROM feed
)
SELECT
    ingest_date,
    file_name,
    raw_name AS product_name,
    price AS sale_price,
    if(outcome = 'repaired', strftime(file_time, '%Y-%m-%d %-H:%M:%S'), stamp) AS ingest_timestamp_utc,
    shop AS ecommerce_name,
    stamp AS original_stamp,
    fault,
    outcome
FROM judged
