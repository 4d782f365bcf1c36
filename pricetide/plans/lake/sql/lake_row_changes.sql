WITH commits AS (
    SELECT commit_version, operation, row_number() OVER (ORDER BY commit_version) AS step FROM lake_commits
),
live AS (
    SELECT step, data_file
    FROM commits c JOIN file_actions a ON a.commit_version <= c.commit_version
    GROUP BY step, data_file
    HAVING first(is_add ORDER BY a.commit_version DESC, is_add DESC)
),
snapshots AS (
    SELECT step, product_name, sale_price, ingest_timestamp_utc, ecommerce_name
    FROM live JOIN lake_rows USING (data_file)
),
previous AS (SELECT * REPLACE (step + 1 AS step) FROM snapshots),
inserted AS (SELECT * FROM snapshots EXCEPT ALL SELECT * FROM previous),
deleted AS (SELECT * FROM previous EXCEPT ALL SELECT * FROM snapshots)
SELECT
    commit_version,
    operation,
    (SELECT count(*) FROM inserted r WHERE r.step = c.step) AS rows_inserted,
    (SELECT count(*) FROM deleted r WHERE r.step = c.step) AS rows_deleted,
    (SELECT count(*) FROM snapshots r WHERE r.step = c.step) AS live_rows
FROM commits c
