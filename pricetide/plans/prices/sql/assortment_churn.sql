WITH days AS (
    SELECT shop, seen_on, list(DISTINCT name_key) AS today FROM sightings GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(lag(today) OVER (PARTITION BY shop ORDER BY seen_on), []) AS yesterday FROM days
),
debuts AS (
    SELECT shop, seen_on, count(*) AS newcomers
    FROM (SELECT shop, min(seen_on) AS seen_on FROM sightings GROUP BY shop, name_key)
    GROUP BY ALL
)
SELECT
    shop AS ecommerce_name,
    seen_on AS stamp_day,
    len(today) AS listed,
    len(list_intersect(today, yesterday)) AS continued,
    coalesce(newcomers, 0) AS first_listed,
    listed - continued - first_listed AS came_back,
    len(yesterday) - continued AS dropped
FROM compared LEFT JOIN debuts USING (shop, seen_on)
