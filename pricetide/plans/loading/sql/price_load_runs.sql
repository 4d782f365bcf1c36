WITH days AS (
    SELECT ingest_date AS load_date, count(*) AS day_rows, bool_or(bad_stamp) AS refused, max(seen_at) AS newest
    FROM feed
    GROUP BY ALL
),
calls AS (
    SELECT
        run_id,
        full_refresh,
        row_number() OVER (ORDER BY run_started_at, run_id) AS step,
        coalesce(ingest_date, CAST(make_timestamp(epoch_us(run_started_at)) AS DATE)) AS load_date
    FROM load_runs
),
judged AS (
    SELECT
        *,
        CASE
            WHEN day_rows IS NULL THEN 'missing'
            WHEN refused THEN 'refused'
            WHEN full_refresh OR count(*) FILTER (NOT refused) OVER (ORDER BY step) = 1 THEN 'full'
            ELSE 'incremental'
        END AS status
    FROM calls LEFT JOIN days USING (load_date)
),
-- Every full load starts a new generation of the table.
generations AS (
    SELECT *, count(*) FILTER (status = 'full') OVER (ORDER BY step) AS generation FROM judged
),
marked AS (
    SELECT
        *,
        CASE WHEN max(newest) FILTER (status = 'full') OVER so_far IS NOT NULL
            THEN max(newest) FILTER (NOT refused) OVER so_far END AS mark
    FROM generations
    WINDOW so_far AS (PARTITION BY generation ORDER BY step)
),
runs AS (
    SELECT *, lag(mark) OVER (ORDER BY step) AS mark_before FROM marked
),
loaded AS (
    SELECT step, generation, status, name_key, shop
    FROM runs JOIN feed ON ingest_date = load_date
    WHERE status = 'full' OR (status = 'incremental' AND seen_at > mark_before)
    QUALIFY status = 'full' OR row_number() OVER (PARTITION BY step, name_key ORDER BY seen_at DESC, shop) = 1
),
added AS (
    SELECT step, generation
    FROM loaded
    QUALIFY status = 'full' OR name_key IS NULL OR shop IS NULL
        OR step = min(step) OVER (PARTITION BY generation, name_key, shop)
)
SELECT
    run_id,
    load_date,
    status,
    coalesce(day_rows, 0) AS rows_read,
    (SELECT count(*) FROM loaded l WHERE l.step = r.step) AS rows_loaded,
    (SELECT count(*) FROM added a WHERE a.generation = r.generation AND a.step <= r.step) AS table_rows,
    mark AS high_water_mark
FROM runs r
