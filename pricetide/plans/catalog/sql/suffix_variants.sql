SELECT v.name_key AS variant_key, b.name_key AS base_key, array_to_string(v.words[len(b.words) + 1:], ' ') AS suffix
FROM titles v
JOIN titles b ON v.words[:3] = b.words[:3]
WHERE len(b.words) >= 3 AND len(b.words) < len(v.words) AND v.words[:len(b.words)] = b.words
QUALIFY row_number() OVER (PARTITION BY v.name_key ORDER BY len(b.words), b.name_key) = 1
