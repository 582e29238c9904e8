-- The fields of the well-shaped records, null where missing, and what each could be read as.
WITH cells AS (
    SELECT
        file_id,
        record_no,
        generate_subscripts(fields, 1)::INT AS column_no,
        unnest(column_names) AS column_name,
        unnest(fields) AS field
    FROM ${record_fields} JOIN ${check_extract_headers} USING (file_id)
    WHERE record_no <> 0 AND len(fields) = len(column_names)
)
SELECT
    * EXCLUDE field,
    if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, field) AS value,
    regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
    is_bigint AND try_cast(value AS INT) IS NOT NULL AS is_int,
    regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(value AS DOUBLE)) IS TRUE AS is_double,
    regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND (year(try_strptime(value, '%m/%d/%Y')) > 0) IS TRUE AS is_date
FROM cells
