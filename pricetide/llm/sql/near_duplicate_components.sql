-- Every document's class under links of 5-word shingle sets with a Jaccard similarity of 0.75 or more.
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
overlaps_of AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM overlaps_of JOIN sizes of_a ON of_a.doc_id = a JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * shared >= 75 * (of_a.n_shingles + of_b.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
