WITH old AS (
    SELECT name_key, shop, count(*) AS copies, first(price ORDER BY seen_at DESC, price) AS old_price
    FROM stored
    GROUP BY ALL
)
SELECT
    name_key AS product_name_sha256,
    shop AS ecommerce_name,
    CASE
        WHEN copies IS NULL THEN 'insert'
        WHEN old_price IS NOT DISTINCT FROM price THEN 'same_price'
        ELSE 'new_price'
    END AS change_kind,
    coalesce(copies, 0) AS matched_rows,
    old_price,
    price AS new_price,
    seen_at AS new_time
FROM first_batch LEFT JOIN old USING (name_key, shop)
