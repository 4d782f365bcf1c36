WITH listings AS (
    SELECT name_key, shop, regexp_extract(key_text, '\S+') AS brand, first(price ORDER BY seen_at DESC, price) AS price
    FROM offers
    GROUP BY ALL
)
SELECT
    ['brand_shop', 'brand', 'shop', 'total'][grouping(brand, shop) + 1] AS group_level,
    brand,
    shop AS ecommerce_name,
    count(*) AS listings,
    count(DISTINCT name_key) AS products,
    min(price) AS min_price,
    median(price) AS median_price,
    avg(price) AS mean_price,
    max(price) AS max_price
FROM listings
GROUP BY CUBE (brand, shop)
HAVING count(*) > 0
