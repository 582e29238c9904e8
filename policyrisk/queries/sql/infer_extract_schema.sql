-- The type that fits all values of each header field.
WITH header_fields AS (
    SELECT
        file_id,
        generate_subscripts(column_names, 1)::INT AS column_no,
        unnest(column_names) AS column_name
    FROM ${check_extract_headers}
)
SELECT
    file_id,
    column_no,
    column_name,
    count(value) AS n_values,
    count(record_no) - count(value) AS n_missing,
    CASE count(value)
        WHEN 0 THEN 'empty'
        WHEN count(*) FILTER (is_bigint) THEN 'bigint'
        WHEN count(*) FILTER (is_double) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM header_fields LEFT JOIN ${record_cells} USING (file_id, column_no, column_name)
GROUP BY ALL
