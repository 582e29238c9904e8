-- The endorsement days on or before each loss day.
WITH cleaned AS ${clean_transactions},
losses AS (SELECT DISTINCT policy_id, claim_date_of_loss FROM cleaned WHERE claim_date_of_loss IS NOT NULL),
changes AS (SELECT DISTINCT policy_id AS changed_policy, effective_date_endorsement AS day FROM cleaned)
SELECT
    policy_id,
    claim_date_of_loss,
    max(day) AS last_endorsement_date,
    (claim_date_of_loss - max(day))::INT AS days_since,
    count(day)::INT AS endorsements_before,
    (count(day) FILTER (claim_date_of_loss - day <= 14))::INT AS endorsements_last_14
FROM losses LEFT JOIN changes ON changed_policy = policy_id AND day <= claim_date_of_loss
GROUP BY policy_id, claim_date_of_loss
