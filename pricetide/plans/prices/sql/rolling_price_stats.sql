SELECT
    d.name_key AS product_name_sha256,
    d.shop AS ecommerce_name,
    d.seen_on AS price_day,
    d.price AS sale_price,
    count(p.price) AS prior_days,
    min(p.price) AS prior_low,
    max(p.price) AS prior_high,
    avg(p.price) AS prior_mean,
    coalesce(d.price < min(p.price), false) AS is_new_low
FROM daily_prices d
LEFT JOIN daily_prices p
    ON p.name_key = d.name_key AND p.shop = d.shop AND p.seen_on BETWEEN d.seen_on - 7 AND d.seen_on - 1
GROUP BY d.name_key, d.shop, d.seen_on, d.price
