WITH regular AS (
    SELECT name_key, shop, first(price ORDER BY times DESC, price DESC) AS regular_price, max(latest) AS listed_until
    FROM (SELECT name_key, shop, price, count(*) AS times, max(seen_on) AS latest FROM daily_prices GROUP BY ALL)
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name_key, shop ORDER BY seen_on) AS day_no
    FROM daily_prices JOIN regular USING (name_key, shop)
),
on_sale AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY name_key, shop ORDER BY seen_on) AS episode
    FROM numbered
    WHERE price < 0.9::DOUBLE * regular_price
)
SELECT
    name_key AS product_name_sha256,
    shop AS ecommerce_name,
    min(seen_on) AS first_day,
    max(seen_on) AS last_day,
    count(*) AS sale_days,
    regular_price,
    min(price) AS lowest_price,
    max(seen_on) < listed_until AS has_ended
FROM on_sale
GROUP BY name_key, shop, episode, regular_price, listed_until
