WITH listings AS (
    SELECT name_key, shop, max(seen_at) AS stored_at
    FROM stored
    WHERE name_key IS NOT NULL AND shop IS NOT NULL
    GROUP BY ALL
),
crawled AS (
    SELECT name_key, shop, max(seen_at) AS crawled_at FROM feed GROUP BY ALL
),
ages AS (
    SELECT
        name_key AS product_name_sha256,
        shop AS ecommerce_name,
        greatest(stored_at, crawled_at) AS last_seen,
        CAST((SELECT max(ingest_date) FROM price_feed) - CAST(last_seen AS DATE) AS INTEGER) AS days_unseen,
        crawled_at IS NOT NULL AS in_feed
    FROM listings LEFT JOIN crawled USING (name_key, shop)
)
SELECT * FROM ages WHERE days_unseen > 7 OR days_unseen IS NULL
