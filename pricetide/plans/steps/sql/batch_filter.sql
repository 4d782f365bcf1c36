SELECT * FROM price_feed WHERE ingest_timestamp_utc = '2025-06-01 3:03:30'
