SELECT
    product_name,
    ingest_timestamp_utc,
    ecommerce_name,
    count(*) AS row_count,
    count(DISTINCT sale_price) FILTER (NOT isnan(sale_price)) AS price_count,
    min(sale_price) FILTER (NOT isnan(sale_price)) AS min_price,
    max(sale_price) FILTER (NOT isnan(sale_price)) AS max_price,
    count(DISTINCT ingest_date) AS folder_count
FROM price_feed
GROUP BY ALL
HAVING price_count > 1
