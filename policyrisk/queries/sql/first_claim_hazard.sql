-- The life table of first losses, with every watched week of every term written out.
WITH identified AS (FROM policy_transactions WHERE policy_id IS NOT NULL),
cleaned AS (WITH policy_transactions AS (FROM identified) FROM ${clean_transactions}),
marked AS (
    SELECT
        *,
        transaction_type IN ('new business', 'renewal')
            AND policy_end_date IS DISTINCT FROM policy_start_date AS opens
    FROM cleaned
),
terms AS (
    SELECT
        min(transaction_type) FILTER (opens) AS term_type,
        min(claim_date_of_loss) FILTER (claim_date_of_loss >= policy_start_date) AS first_loss,
        least(
            first_loss,
            min(policy_end_date) FILTER (opens),
            min(policy_transaction_date) FILTER (transaction_type = 'cancel'),
            (SELECT max(policy_transaction_date) FROM cleaned)
        ) AS last_day,
        policy_start_date AS first_day
    FROM marked
    GROUP BY policy_id, policy_start_date
),
watched AS (
    SELECT *, (last_day - first_day) // 7 + 1 AS last_week, unnest(range(1, last_week + 1))::INT AS week_no
    FROM terms
    WHERE term_type IS NOT NULL AND last_day >= first_day
)
SELECT
    term_type,
    week_no,
    count(*) AS at_risk,
    count(*) FILTER (week_no = last_week AND first_loss = last_day) AS first_claims,
    first_claims / at_risk AS hazard,
    product(1 - hazard) OVER (PARTITION BY term_type ORDER BY week_no) AS claim_free
FROM watched
GROUP BY term_type, week_no
