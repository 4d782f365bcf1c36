SELECT
    strftime(seen_at, '%Y%m%dT%H%M%S') AS batch,
    count(*) AS row_count,
    count(DISTINCT stamp) AS stamp_spellings,
    count(*) - count(raw_name) AS null_names,
    CAST(coalesce(sum(length(raw_name)), 0) AS BIGINT) AS name_chars
FROM feed
WHERE seen_at IS NOT NULL
GROUP BY ALL
