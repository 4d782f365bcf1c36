SELECT name_key AS product_name_sha256, shop AS ecommerce_name, count(*) AS row_count
FROM stored
GROUP BY ALL
HAVING count(*) > 1
