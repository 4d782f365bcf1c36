WITH RECURSIVE numbered AS (
    SELECT name_key, list_sort(list_distinct(list_filter(words, lambda w: regexp_matches(w, '\d')))) AS sizes
    FROM titles
),
links AS (
    SELECT key_a, key_b
    FROM title_pairs
    JOIN numbered a ON a.name_key = key_a
    JOIN numbered b ON b.name_key = key_b
    WHERE a.sizes = b.sizes AND 10 * in_both >= 7 * in_either
),
reachable AS (
    SELECT key_a, key_b FROM links
    UNION
    SELECT r.key_a, l.key_b FROM reachable r JOIN links l ON l.key_a = r.key_b
)
SELECT key_a AS product_name_sha256, min(key_b) AS group_key, count(*) AS group_size FROM reachable GROUP BY key_a
