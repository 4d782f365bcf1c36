SELECT raw_name AS product_name, count(*) AS row_count, clean_name FROM feed GROUP BY ALL
