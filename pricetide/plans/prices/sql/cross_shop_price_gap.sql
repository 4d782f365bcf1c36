SELECT
    name_key AS product_name_sha256,
    count(*) AS days_compared,
    count(*) FILTER (a.price < b.price) AS days_01_cheaper,
    count(*) FILTER (b.price < a.price) AS days_02_cheaper,
    avg(a.price / b.price) AS mean_ratio,
    max(seen_on) AS last_day,
    arg_max(a.price, seen_on) AS price_01,
    arg_max(b.price, seen_on) AS price_02
FROM daily_prices a JOIN daily_prices b USING (name_key, seen_on)
WHERE a.shop = 'ecommerce_01' AND b.shop = 'ecommerce_02'
GROUP BY name_key
