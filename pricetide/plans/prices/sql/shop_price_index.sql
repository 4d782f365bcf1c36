WITH days AS (
    SELECT shop, seen_on, count(*) AS listings, lag(seen_on) OVER (PARTITION BY shop ORDER BY seen_on) AS day_before
    FROM daily_prices
    GROUP BY shop, seen_on
),
links AS (
    SELECT d.shop, d.seen_on, listings, count(p.price) AS matched, coalesce(geomean(d.price / p.price), 1) AS link
    FROM daily_prices d
    JOIN days USING (shop, seen_on)
    LEFT JOIN daily_prices p ON p.name_key = d.name_key AND p.shop = d.shop AND p.seen_on = day_before
    GROUP BY d.shop, d.seen_on, listings
),
chained AS (
    SELECT *, product(link) OVER (PARTITION BY shop ORDER BY seen_on) AS chain FROM links
)
SELECT
    shop AS ecommerce_name,
    seen_on AS price_day,
    matched AS matched_listings,
    link AS daily_link,
    100 * chain / first_value(chain) OVER (PARTITION BY shop ORDER BY listings DESC, seen_on) AS price_index
FROM chained
