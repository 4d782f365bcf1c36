WITH changes AS (
    SELECT
        *,
        lag(price) OVER (PARTITION BY name_key, shop ORDER BY seen_on) AS previous_price,
        max(seen_on) OVER (PARTITION BY name_key, shop) AS last_day
    FROM daily_prices
    QUALIFY price <> previous_price
),
spells AS (
    SELECT *, lead(seen_on) OVER (PARTITION BY name_key, shop ORDER BY seen_on) AS end_day FROM changes
),
durations AS (
    SELECT
        shop AS ecommerce_name,
        if(price > previous_price, 'up', 'down') AS direction,
        CAST(coalesce(end_day, last_day) - seen_on AS INTEGER) AS duration_days,
        count(end_day) AS ended,
        count(*) - count(end_day) AS censored
    FROM spells
    GROUP BY ALL
),
risks AS (
    SELECT
        *,
        CAST(sum(ended + censored) OVER (PARTITION BY ecommerce_name, direction ORDER BY duration_days DESC) AS BIGINT)
            AS at_risk
    FROM durations
)
SELECT ecommerce_name, direction, duration_days, at_risk, ended, censored,
    product(1 - ended / at_risk) OVER (PARTITION BY ecommerce_name, direction ORDER BY duration_days) AS survival
FROM risks
