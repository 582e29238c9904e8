-- The manifest after all files have been loaded.
WITH refused AS ${rejected_extract_records},
kept AS (
    SELECT file_id, count(*) AS n, min(booked) AS first_booked, max(booked) AS last_booked
    FROM (
        SELECT file_id, try_strptime(value, '%m/%d/%Y')::DATE AS booked
        FROM ${record_cells} ANTI JOIN refused USING (file_id, record_no)
        WHERE column_name = 'policy_transaction_date'
    )
    GROUP BY file_id
)
SELECT
    file_id,
    usable,
    coalesce(n, 0) AS n_accepted,
    n_records - n_accepted AS n_rejected,
    first_booked,
    last_booked
FROM ${check_extract_headers} LEFT JOIN kept USING (file_id)
