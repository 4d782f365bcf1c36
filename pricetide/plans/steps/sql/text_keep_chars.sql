SELECT product_name, count(*) AS row_count, regexp_replace(kept, '[()]', '', 'g') AS filtered
FROM feed_text
GROUP BY ALL
