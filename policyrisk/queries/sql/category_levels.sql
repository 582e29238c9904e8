-- The numbered levels of each category.
SELECT
    column_name,
    level_value,
    column_name || '_' || level_value AS indicator,
    row_number() OVER (
        PARTITION BY column_name
        ORDER BY if(column_name IN ('term', 'term_length'), try_cast(level_value AS INT), 0), level_value
    )::INT AS level_no,
    count(*) AS policies
FROM ${policy_levels}
WHERE level_value IS NOT NULL
GROUP BY column_name, level_value
