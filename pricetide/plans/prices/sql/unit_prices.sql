WITH latest AS (
    SELECT raw_name, shop, first(price ORDER BY seen_at DESC, price) AS price FROM offers GROUP BY ALL
),
sized AS (
    SELECT
        *,
        regexp_extract(
            translate(raw_name, '๐๑๒๓๔๕๖๗๘๙MLGKPCS', '0123456789mlgkpcs'),
            '(?:^|[^A-Za-z0-9.])(\d+(?:\.\d+)?) ?(ml|มล|l|ลิตร|g|กรัม|kg|กก|pcs|ชิ้น)(?:$|[^A-Za-z])',
            ['amount', 'unit']
        ) AS pack
    FROM latest
)
SELECT
    raw_name AS product_name,
    shop AS ecommerce_name,
    price AS sale_price,
    nullif(TRY_CAST(pack.amount AS DOUBLE), 0) * if(pack.unit IN ('l', 'ลิตร', 'kg', 'กก'), 1000, 1) AS quantity,
    CASE
        WHEN quantity IS NULL THEN NULL
        WHEN pack.unit IN ('ml', 'มล', 'l', 'ลิตร') THEN 'ml'
        WHEN pack.unit IN ('pcs', 'ชิ้น') THEN 'piece'
        ELSE 'g'
    END AS base_unit,
    price / quantity AS unit_price
FROM sized
