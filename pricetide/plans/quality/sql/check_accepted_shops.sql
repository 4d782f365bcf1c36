SELECT ecommerce_name, count(*) AS row_count
FROM stored_prices
WHERE ecommerce_name NOT IN ('ecommerce_01', 'ecommerce_02')
GROUP BY ALL
