SELECT stamp AS ingest_timestamp_utc, count(*) AS row_count, seen_at FROM feed GROUP BY ALL
