WITH occurrences AS (
    SELECT row_id, product_name, unnest(regexp_extract_all(product_name, '[^A-Za-z0-9\s\p{Thai}+&()-]')) AS symbol
    FROM (SELECT product_name, row_number() OVER () AS row_id FROM price_feed)
)
SELECT
    unicode(symbol) AS code_point,
    count(*) AS occurrences,
    count(DISTINCT row_id) AS row_count,
    count(DISTINCT product_name) AS name_count
FROM occurrences
GROUP BY ALL
