SELECT
    name_key AS product_name_sha256,
    key_text,
    count(*) AS name_count,
    CAST(sum(copies) AS BIGINT) AS row_count,
    first(raw_name ORDER BY copies DESC, raw_name) AS top_name,
    count(DISTINCT regexp_extract_all(raw_name, '\d+(?:\.\d+)?')) > 1 AS numbers_differ
FROM (SELECT name_key, key_text, raw_name, count(*) AS copies FROM feed WHERE raw_name IS NOT NULL GROUP BY ALL)
GROUP BY name_key, key_text
HAVING count(*) > 1
