WITH states AS (
    SELECT *, row_number() OVER (PARTITION BY moment, name_key, shop) AS copy_no
    FROM (SELECT 'before' AS moment, * FROM stored UNION ALL SELECT 'after', * FROM after_first_batch)
),
counts AS (
    SELECT
        moment,
        count(copy_no) - count(name_key) AS not_null_product_name_sha256,
        count(copy_no) - count(clean_name) AS not_null_product_name,
        count(copy_no) - count(price) AS not_null_sale_price,
        count(copy_no) - count(shop) AS not_null_ecommerce_name,
        count(copy_no) - count(seen_at) AS not_null_ingest_timestamp_utc,
        count(*) FILTER (copy_no = 2) AS unique_key_shop,
        count(*) FILTER (price < 0 OR price > 10000 OR isnan(price)) AS price_between,
        count(DISTINCT shop) FILTER (shop NOT IN ('ecommerce_01', 'ecommerce_02')) AS accepted_shops
    FROM (SELECT unnest(['before', 'after']) AS moment) LEFT JOIN states USING (moment)
    GROUP BY moment
)
SELECT
    check_name,
    max(failures) FILTER (moment = 'before') AS failures_before,
    max(failures) FILTER (moment = 'after') AS failures_after,
    failures_after = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (moment)) INTO NAME check_name VALUE failures)
GROUP BY check_name
