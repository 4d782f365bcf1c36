SELECT ecommerce_name, count(*) AS row_count
FROM price_feed
WHERE ecommerce_name NOT IN ('ecommerce_01', 'ecommerce_02')
GROUP BY ALL
