WITH cells AS (
    SELECT
        file_path,
        line_no,
        len(fields) AS width,
        CAST(generate_subscripts(fields, 1) AS INTEGER) AS column_position,
        unnest(fields) AS cell
    FROM upload_lines
    WHERE is_csv
),
inferred AS (
    SELECT
        file_path,
        column_position,
        h.cell AS column_name,
        count(v.cell) AS value_count,
        CASE
            WHEN bool_and(regexp_full_match(v.cell, '-?\d{1,18}')) THEN 'long'
            WHEN bool_and(regexp_full_match(v.cell, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string'
        END AS inferred_type
    FROM cells h
    LEFT JOIN (SELECT * FROM cells WHERE line_no > 1) v USING (file_path, width, column_position)
    WHERE h.line_no = 1
    GROUP BY file_path, column_position, h.cell
)
SELECT
    *,
    concat(column_position, ' ', inferred_type, ' ', column_name) IN (
        '1 string product_name', '2 double sale_price', '3 string ingest_timestamp_utc', '4 string ecommerce_name'
    ) AS as_declared
FROM inferred
