-- Losses from 0 to 7 days after an endorsement of the same policy.
WITH policy_transactions AS (FROM ${feed_transactions} WHERE policy_id IS NOT NULL),
cleaned AS ${clean_transactions}
SELECT policy_id, endorsement_date, loss_date, (loss_date - endorsement_date)::INT AS days_between
FROM (SELECT DISTINCT policy_id, effective_date_endorsement AS endorsement_date FROM cleaned)
JOIN (SELECT DISTINCT policy_id, claim_date_of_loss AS loss_date FROM cleaned) USING (policy_id)
WHERE days_between BETWEEN 0 AND 7
