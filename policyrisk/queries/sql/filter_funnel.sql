-- Rows and policies left after each filter.
WITH cleaned AS ${clean_transactions},
kept AS (SELECT * FROM cleaned WHERE policy_id NOT IN ${start_day_cancels}),
opening AS (SELECT * FROM kept WHERE transaction_type IN ('new business', 'renewal'))
SELECT
    1 AS step_no,
    'raw' AS step_name,
    count(*) AS n_rows,
    count(DISTINCT coalesce(policy_id, 0)) AS n_policies
FROM policy_transactions
UNION ALL SELECT 2, 'deduplicated', count(*), count(DISTINCT policy_id) FROM cleaned
UNION ALL SELECT 3, 'not_cancelled_at_start', count(*), count(DISTINCT policy_id) FROM kept
UNION ALL SELECT 4, 'opening_type', count(*), count(DISTINCT policy_id) FROM opening
UNION ALL SELECT 5, 'real_term', count(*), count(DISTINCT policy_id) FROM ${prepared_rows}
