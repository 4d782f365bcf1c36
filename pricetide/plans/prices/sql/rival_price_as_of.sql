SELECT
    p.name_key AS product_name_sha256,
    p.shop AS ecommerce_name,
    p.seen_at AS ingest_timestamp_utc,
    p.price AS sale_price,
    max(r.seen_at) AS rival_time,
    arg_max(r.price, r.seen_at) AS rival_price
FROM price_points p
LEFT JOIN price_points r
    ON r.name_key = p.name_key AND r.shop <> p.shop AND r.seen_at BETWEEN p.seen_at - INTERVAL 72 HOUR AND p.seen_at
GROUP BY ALL
