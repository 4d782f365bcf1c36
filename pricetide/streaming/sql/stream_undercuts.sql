SELECT
    o.name_key AS product_name_sha256,
    o.shop AS ecommerce_name,
    o.seen_at AS offer_time,
    r.seen_at AS rival_time,
    o.price AS sale_price,
    r.price AS rival_price
FROM price_points o
JOIN price_points r ON r.name_key = o.name_key AND r.shop <> o.shop
WHERE r.seen_at BETWEEN o.seen_at - INTERVAL 12 HOUR AND o.seen_at AND o.price < r.price
