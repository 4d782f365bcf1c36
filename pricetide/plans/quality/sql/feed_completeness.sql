WITH calendar AS (
    SELECT CAST(midnight AS DATE) AS ingest_date, unnest(['ecommerce_01', 'ecommerce_02']) AS shop
    FROM (
        SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS midnight FROM price_feed
    )
),
arrivals AS (
    SELECT ingest_date, shop, file_name, ingest_date - CAST(seen_at AS DATE) AS delay FROM feed
),
days AS (
    SELECT
        ingest_date,
        shop AS ecommerce_name,
        count(file_name) AS row_count,
        count(*) FILTER (delay > 0) AS late_rows,
        CAST(greatest(max(delay), 0) AS INTEGER) AS max_delay_days,
        median(count(file_name)::DOUBLE) OVER (
            PARTITION BY shop ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS usual_rows
    FROM calendar LEFT JOIN arrivals USING (ingest_date, shop)
    GROUP BY ingest_date, shop
)
SELECT
    *,
    CASE WHEN row_count = late_rows THEN 'missing' WHEN row_count < usual_rows / 2 THEN 'thin' ELSE 'ok' END AS status
FROM days
