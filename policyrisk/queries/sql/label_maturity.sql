-- The flagged policies whose flag was booked within each number of days after the start, among the
-- terms that began at least a year before the last booking.
WITH cleaned AS (
    SELECT *, policy_transaction_date - policy_start_date AS delay FROM ${clean_transactions}
    QUALIFY max(policy_transaction_date) OVER () - policy_start_date >= 365
),
setting_rows AS (
    SELECT policy_id, 'has_claim_first_14' AS flag_name, delay
    FROM cleaned WHERE claim_date_of_loss - policy_start_date <= 14
    UNION ALL
    SELECT policy_id, 'has_endorsement_first_7', delay
    FROM cleaned WHERE effective_date_endorsement - policy_start_date <= 7
)
SELECT
    flag_name,
    wait_days,
    count(DISTINCT policy_id) AS flagged,
    count(DISTINCT policy_id) FILTER (delay <= wait_days) AS known,
    known / flagged AS known_share
FROM (SELECT *, unnest([7, 14, 21, 30, 45, 60, 90, 180, 365]) AS wait_days FROM setting_rows)
GROUP BY flag_name, wait_days
