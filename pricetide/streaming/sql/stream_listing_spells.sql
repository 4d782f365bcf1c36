WITH gaps AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY name_key, shop ORDER BY seen_at) + INTERVAL 60 HOUR AS after_gap
    FROM sightings
),
spells AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY name_key, shop ORDER BY seen_at) AS spell FROM gaps
)
SELECT
    name_key AS product_name_sha256,
    shop AS ecommerce_name,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen,
    count(*) AS row_count
FROM spells
GROUP BY name_key, shop, spell
