-- The policies that each flag would mark under each limit from 0 to 60 days.
WITH gaps AS (
    SELECT
        min(effective_date_endorsement - policy_start_date) AS early_endorsement,
        min(claim_date_of_loss - policy_start_date) AS early_claim,
        max(policy_end_date - claim_date_of_loss) AS late_claim
    FROM ${clean_transactions}
    GROUP BY policy_id
),
limits AS (
    SELECT
        unnest(['early_endorsement', 'early_claim', 'late_claim']) AS flag_name,
        range::INT AS day_limit
    FROM range(61)
)
SELECT
    flag_name,
    day_limit,
    count(gap) AS flagged,
    flagged / (SELECT nullif(count(*), 0) FROM gaps) AS flagged_share
FROM limits
LEFT JOIN (FROM gaps UNPIVOT (gap FOR name IN (COLUMNS(*)))) ON name = flag_name AND gap <= day_limit
GROUP BY flag_name, day_limit
