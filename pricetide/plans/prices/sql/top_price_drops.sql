SELECT
    d.shop AS ecommerce_name,
    d.seen_on AS price_day,
    CAST(row_number() OVER (
        PARTITION BY d.shop, d.seen_on ORDER BY d.price / p.price, d.name_key
    ) AS INTEGER) AS drop_rank,
    d.name_key AS product_name_sha256,
    p.price AS previous_price,
    d.price AS sale_price,
    d.price / p.price AS price_ratio
FROM daily_prices d
JOIN daily_prices p ON p.name_key = d.name_key AND p.shop = d.shop AND p.seen_on = d.seen_on - 1
WHERE d.price < p.price
QUALIFY drop_rank <= 10
