SELECT
    time_bucket(INTERVAL 6 HOUR, seen_at) - to_hours(hours_back) AS window_start,
    shop AS ecommerce_name,
    count(*) AS row_count,
    count(*) - count(raw_name) AS null_names,
    count(*) - count(price) AS null_prices,
    count(*) FILTER (price < 0 OR price > 10000 OR isnan(price)) AS bad_prices
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM feed WHERE seen_at IS NOT NULL)
GROUP BY ALL
