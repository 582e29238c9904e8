-- Missing and distinct values, ranges and padding of each raw column.
WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM policy_transactions)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
),
typed AS (
    SELECT
        column_name,
        name,
        column_type = 'VARCHAR' AS is_text,
        if(is_text, value, NULL) AS text,
        if(is_text OR value LIKE '%nan', NULL, try_cast(value AS DOUBLE)) AS number,
        if(column_type = 'DOUBLE', (number + 0.0)::VARCHAR, value) AS known
    FROM (DESCRIBE SELECT * FROM policy_transactions) LEFT JOIN cells ON name = column_name
)
SELECT
    column_name,
    count(name) AS n_rows,
    count(name) - count(known) AS n_missing,
    count(DISTINCT known) AS n_distinct,
    min(number) AS min_number,
    max(number) AS max_number,
    max(length(text))::INT AS max_length,
    if(is_text, count(*) FILTER (text LIKE ' %' OR text LIKE '% '), NULL) AS n_padded
FROM typed
GROUP BY column_name, is_text
