SELECT product_name, count(*) AS row_count, regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS trimmed
FROM price_feed
GROUP BY product_name
