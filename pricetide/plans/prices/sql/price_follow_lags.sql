WITH price_moves AS (
    SELECT d.name_key, d.shop, d.seen_on, CASE WHEN d.price > p.price THEN 'up' ELSE 'down' END AS direction
    FROM daily_prices d
    JOIN daily_prices p ON p.name_key = d.name_key AND p.shop = d.shop AND p.seen_on = d.seen_on - 1
    WHERE d.price <> p.price
),
answered AS (
    SELECT m.name_key, m.shop, m.seen_on, m.direction, CAST(min(a.seen_on - m.seen_on) AS INTEGER) AS lag_days
    FROM price_moves m
    LEFT JOIN price_moves a ON a.name_key = m.name_key AND a.shop <> m.shop AND a.direction = m.direction
        AND a.seen_on BETWEEN m.seen_on + 1 AND m.seen_on + 3
    GROUP BY m.name_key, m.shop, m.seen_on, m.direction
)
SELECT
    shop AS leading_shop,
    direction,
    lag_days,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY shop, direction) AS move_share
FROM answered
GROUP BY shop, direction, lag_days
