SELECT key_a, key_b, CAST(in_both AS INTEGER) AS shared_words, in_both / in_either AS similarity
FROM title_pairs
WHERE key_a < key_b AND 5 * in_both >= 3 * in_either
