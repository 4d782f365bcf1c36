SELECT
    ingest_timestamp_utc,
    ecommerce_name,
    count(*) AS row_count,
    count(price) AS priced_rows,
    avg(price) AS mean_price,
    max(price) AS max_price
FROM (
    SELECT *, CASE WHEN sale_price BETWEEN 0 AND 10000 AND NOT isnan(sale_price) THEN sale_price END AS price
    FROM live_rows
)
GROUP BY ALL
