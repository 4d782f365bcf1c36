SELECT product_name, count(*) AS row_count, sha256(product_name) AS raw_hash FROM price_feed GROUP BY product_name
