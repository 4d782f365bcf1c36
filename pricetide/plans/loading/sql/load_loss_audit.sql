WITH days AS (
    SELECT ingest_date, bool_or(bad_stamp) AS refused, max(seen_at) AS newest FROM feed GROUP BY ALL
),
marks AS (
    SELECT
        ingest_date,
        refused,
        (SELECT max(seen_at) FROM stored) AS stored_mark,
        (SELECT max(e.newest) FROM days e WHERE e.ingest_date < d.ingest_date AND NOT e.refused) AS loaded_mark
    FROM days d
),
screened AS (
    SELECT
        *,
        CASE
            WHEN refused THEN 'refused'
            WHEN stamp IS NULL THEN 'no_time'
            WHEN stored_mark IS NULL OR seen_at <= greatest(stored_mark, loaded_mark) THEN 'late'
        END AS dropped_as
    FROM feed JOIN marks USING (ingest_date)
),
fates AS (
    SELECT
        ingest_date,
        CASE
            WHEN dropped_as IS NOT NULL THEN dropped_as
            WHEN row_number() OVER contest = 1 THEN 'loaded'
            WHEN shop IS NOT DISTINCT FROM first_value(shop) OVER contest THEN 'superseded'
            ELSE 'lost_to_other_shop'
        END AS fate
    FROM screened
    WINDOW contest AS (PARTITION BY ingest_date, dropped_as, name_key ORDER BY seen_at DESC, shop)
)
SELECT ingest_date, fate, count(*) AS row_count FROM fates GROUP BY ALL
