SELECT
    name_key AS product_name_sha256,
    shop AS ecommerce_name,
    seen_on + age AS price_day,
    arg_min(price, age) AS sale_price,
    min(age) AS age_days
FROM (SELECT *, CAST(unnest(range(8)) AS INTEGER) AS age FROM daily_prices)
WHERE seen_on + age <= (SELECT max(seen_on) FROM offers)
GROUP BY ALL
