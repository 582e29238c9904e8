-- The refused records, each with its first fault.
WITH expected AS (
    SELECT column_name, column_type, row_number() OVER () AS place
    FROM (DESCRIBE SELECT * FROM policy_transactions)
),
faults AS (
    SELECT
        file_id,
        record_no,
        arg_min(column_name, place) FILTER (
            NOT CASE column_type
                WHEN 'BIGINT' THEN is_bigint WHEN 'INTEGER' THEN is_int WHEN 'DOUBLE' THEN is_double
            END
        ) AS bad_number,
        arg_min(column_name, place) FILTER (column_name LIKE '%date%' AND NOT is_date) AS bad_date
    FROM ${record_cells} JOIN expected USING (column_name)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_id,
    record_no,
    CASE
        WHEN NOT usable THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(column_names) THEN 'bad_shape'
        WHEN bad_number IS NOT NULL THEN 'bad_number'
        WHEN bad_date IS NOT NULL THEN 'bad_date'
    END AS reason,
    if(usable, coalesce(bad_number, bad_date), NULL) AS column_name,
    record_text
FROM ${record_fields}
JOIN ${check_extract_headers} USING (file_id)
LEFT JOIN faults USING (file_id, record_no)
WHERE record_no <> 0 AND reason IS NOT NULL
