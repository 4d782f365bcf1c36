WITH raw AS (
    SELECT product_name, sale_price, ingest_timestamp_utc, ecommerce_name FROM price_feed
),
bags AS (
    SELECT 'feed' AS bag, * FROM raw
    UNION ALL
    SELECT 'lake', * FROM live_rows
    UNION ALL
    SELECT 'both', * FROM (SELECT * FROM raw INTERSECT ALL SELECT * FROM live_rows)
)
SELECT
    ingest_timestamp_utc,
    count(*) FILTER (bag = 'feed') AS feed_count,
    count(*) FILTER (bag = 'lake') AS lake_count,
    count(*) FILTER (bag = 'both') AS in_both,
    feed_count - in_both AS only_in_feed,
    lake_count - in_both AS only_in_lake
FROM bags
GROUP BY ingest_timestamp_utc
