WITH counts AS (
    SELECT
        ingest_date,
        count(*) AS row_count,
        count(*) - count(name_key) AS not_null_product_name_sha256,
        count(*) - count(clean_name) AS not_null_product_name,
        count(*) - count(price) AS not_null_sale_price,
        count(*) - count(shop) AS not_null_ecommerce_name,
        count(*) - count(seen_at) AS not_null_ingest_timestamp_utc,
        count(*) FILTER (copy_no = 2) AS unique_key_shop,
        count(*) FILTER (price < 0 OR price > 10000 OR isnan(price)) AS price_between,
        count(DISTINCT shop) FILTER (shop NOT IN ('ecommerce_01', 'ecommerce_02')) AS accepted_shops
    FROM (SELECT *, row_number() OVER (PARTITION BY ingest_date, name_key, shop) AS copy_no FROM feed)
    GROUP BY ingest_date
)
SELECT ingest_date, check_name, failures, row_count, failures = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (ingest_date, row_count)) INTO NAME check_name VALUE failures)
