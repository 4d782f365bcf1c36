-- The table after each day in turn.
WITH RECURSIVE days AS (
    SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS step
    FROM feed
    GROUP BY ingest_date
    HAVING NOT bool_or(bad_stamp)
),
newest AS (
    SELECT step, name_key, clean_name, price, shop, seen_at
    FROM feed JOIN days USING (ingest_date)
    QUALIFY row_number() OVER (PARTITION BY step, name_key ORDER BY seen_at DESC, shop, price, clean_name) = 1
),
states AS (
    SELECT 0::BIGINT AS step, * FROM stored
    UNION ALL
    (
        WITH old AS (SELECT * FROM states WHERE step < (SELECT count(*) FROM days)),
        batch AS (
            SELECT * FROM newest
            WHERE step = (SELECT max(step) + 1 FROM old) AND seen_at > (SELECT max(seen_at) FROM old)
        )
        SELECT o.* REPLACE (o.step + 1 AS step) FROM old o ANTI JOIN batch b USING (name_key, shop)
        UNION ALL
        SELECT b.* FROM batch b LEFT JOIN old o USING (name_key, shop)
    )
)
SELECT name_key AS product_name_sha256, clean_name AS product_name, price AS sale_price,
    shop AS ecommerce_name, seen_at AS ingest_timestamp_utc
FROM states
WHERE step = (SELECT count(*) FROM days)
