SELECT raw_name AS product_name, count(*) AS row_count, name_key FROM feed GROUP BY ALL
