WITH medians AS (
    SELECT name_key, shop, list_sort(list(price)) AS prices,
        (prices[(count(*) + 1) // 2] + prices[count(*) // 2 + 1]) / 2 AS median_price
    FROM offers
    GROUP BY name_key, shop
    HAVING count(*) >= 5
)
SELECT
    name_key AS product_name_sha256,
    shop AS ecommerce_name,
    seen_at AS ingest_timestamp_utc,
    price AS sale_price,
    median_price,
    CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM offers JOIN medians USING (name_key, shop)
WHERE price > 4 * median_price OR price < median_price / 4
