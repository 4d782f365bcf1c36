WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY name_key, shop ORDER BY seen_at)
            - row_number() OVER (PARTITION BY name_key, shop, price ORDER BY seen_at) AS island
    FROM price_points
),
runs AS (
    SELECT name_key, shop, price, min(seen_at) AS valid_from, count(*) AS times_seen
    FROM islands
    GROUP BY name_key, shop, price, island
)
SELECT
    name_key AS product_name_sha256,
    shop AS ecommerce_name,
    valid_from,
    lead(valid_from) OVER listing AS valid_to,
    price AS sale_price,
    lag(price) OVER listing AS previous_price,
    times_seen
FROM runs
WINDOW listing AS (PARTITION BY name_key, shop ORDER BY valid_from)
