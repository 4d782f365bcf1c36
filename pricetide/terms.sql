-- Terms that the SQL definitions of all queries may use.
WITH feed_text AS (
    SELECT
        *,
        regexp_replace(lower(product_name), '[^a-z0-9\s\p{Thai}+&()-]', '', 'g') AS kept
    FROM price_feed
),
-- Every feed row with its clean name, key text, hex key and UTC time (null unless the stamp is readable).
feed AS (
    SELECT
        product_name AS raw_name,
        regexp_replace(kept, '^\s+|\s+$', '', 'g') AS clean_name,
        regexp_replace(regexp_replace(kept, '[()]', '', 'g'), '^\s+|\s+$', '', 'g') AS key_text,
        sha256(key_text) AS name_key,
        sale_price AS price,
        ecommerce_name AS shop,
        ingest_timestamp_utc AS stamp,
        CASE WHEN regexp_full_match(stamp, ' *\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d? *')
            THEN try_strptime(trim(stamp), '%Y-%m-%d %H:%M:%S') END AS seen_at,
        stamp IS NOT NULL AND seen_at IS NULL AS bad_stamp,
        ingest_date,
        file_name
    FROM feed_text
),
stored AS (
    SELECT
        lower(hex(product_name_sha256)) AS name_key,
        product_name AS clean_name,
        sale_price AS price,
        ecommerce_name AS shop,
        make_timestamp(epoch_us(ingest_timestamp_utc)) AS seen_at
    FROM stored_prices
),
-- What the daily load of 2025-06-01 keeps, and the price table after it.
first_batch AS (
    SELECT name_key, clean_name, price, shop, seen_at
    FROM feed
    WHERE ingest_date = DATE '2025-06-01'
        AND seen_at > (SELECT max(seen_at) FROM stored)
        AND ingest_date NOT IN (SELECT ingest_date FROM feed WHERE bad_stamp)
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY seen_at DESC, shop, price, clean_name) = 1
),
after_first_batch AS (
    SELECT s.* FROM stored s ANTI JOIN first_batch b USING (name_key, shop)
    UNION ALL
    SELECT b.* FROM first_batch b LEFT JOIN stored s USING (name_key, shop)
),
sightings AS (
    SELECT *, CAST(seen_at AS DATE) AS seen_on
    FROM feed
    WHERE raw_name IS NOT NULL AND seen_at IS NOT NULL AND shop IN ('ecommerce_01', 'ecommerce_02')
),
offers AS (
    SELECT * FROM sightings WHERE price > 0 AND price <= 10000 AND NOT isnan(price)
),
price_points AS (
    SELECT name_key, shop, seen_at, min(price) AS price FROM offers GROUP BY ALL
),
daily_prices AS (
    SELECT name_key, shop, seen_on, first(price ORDER BY seen_at DESC, price) AS price FROM offers GROUP BY ALL
),
-- The distinct non-empty key texts with their words.
titles AS (
    SELECT
        name_key,
        key_text,
        regexp_extract_all(key_text, '\S+') AS words,
        coalesce(bool_or(shop = 'ecommerce_01'), false) AS in_01,
        coalesce(bool_or(shop = 'ecommerce_02'), false) AS in_02
    FROM feed
    WHERE key_text <> ''
    GROUP BY name_key, key_text
),
-- Every ordered pair of titles with the same first word, a title with itself included.
title_pairs AS (
    SELECT
        a.name_key AS key_a,
        b.name_key AS key_b,
        len(list_intersect(a.words, b.words)) AS in_both,
        len(list_distinct(a.words || b.words)) AS in_either
    FROM titles a
    JOIN titles b ON a.words[1] = b.words[1]
),
-- Uploaded lines with their unquoted fields, which are null if the line is no CSV record.
upload_lines AS (
    SELECT
        *,
        ends_with(file_path, '.csv') AS is_csv,
        line_no > 1 AND line_text <> '' AS is_data,
        CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS body,
        CASE WHEN body <> '' AND regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
        ) END AS fields
    FROM landing_lines
),
-- Data lines bound to the four raw columns by position.
upload_rows AS (
    SELECT
        file_path,
        line_no,
        is_csv,
        coalesce(len(fields) = 4, false) AS has_four,
        has_four AND coalesce(regexp_full_match(fields[2], '-?\d+(\.\d+)?'), true) AS well_formed,
        fields[1] AS raw_name,
        regexp_replace(lower(raw_name), '[^a-z0-9\s\p{Thai}+&()-]', '', 'g') AS kept,
        regexp_replace(kept, '^\s+|\s+$', '', 'g') AS clean_name,
        sha256(regexp_replace(regexp_replace(kept, '[()]', '', 'g'), '^\s+|\s+$', '', 'g')) AS name_key,
        TRY_CAST(fields[2] AS DOUBLE) AS price,
        fields[3] AS stamp,
        CASE WHEN regexp_full_match(stamp, ' *\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d? *')
            THEN try_strptime(trim(stamp), '%Y-%m-%d %H:%M:%S') END AS seen_at,
        stamp IS NOT NULL AND seen_at IS NULL AS bad_stamp,
        fields[4] AS shop
    FROM upload_lines
    WHERE is_data
),
file_actions AS (
    SELECT
        commit_version,
        json_extract_string(TRY_CAST(action_json AS JSON), '$.' || kind || '.path') AS data_file,
        kind = 'add' AS is_add
    FROM (SELECT *, unnest(['add', 'remove']) AS kind FROM lake_actions)
    WHERE data_file IS NOT NULL
),
-- The files that are live by the actions of committed versions, and the rows that are live by the whole log.
committed_files AS (
    SELECT data_file
    FROM file_actions SEMI JOIN lake_commits USING (commit_version)
    GROUP BY data_file
    HAVING first(is_add ORDER BY commit_version DESC, is_add DESC)
),
live_rows AS (
    SELECT product_name, sale_price, ingest_timestamp_utc, ecommerce_name
    FROM lake_rows
    WHERE data_file IN (
        SELECT data_file
        FROM file_actions
        GROUP BY data_file
        HAVING first(is_add ORDER BY commit_version DESC, is_add DESC)
    )
)
