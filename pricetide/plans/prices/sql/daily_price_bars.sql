SELECT
    name_key AS product_name_sha256,
    shop AS ecommerce_name,
    seen_on AS price_day,
    first(price ORDER BY seen_at, price) AS open_price,
    first(price ORDER BY seen_at DESC, price) AS close_price,
    min(price) AS low_price,
    max(price) AS high_price,
    count(*) AS row_count
FROM offers
GROUP BY ALL
