-- By Unicode's full rules the dotted capital I keeps its dot as a combining mark.
SELECT product_name, count(*) AS row_count, lower(replace(product_name, 'İ', 'i' || chr(775))) AS lowered
FROM price_feed
GROUP BY product_name
