-- The three event flags of each policy.
SELECT
    policy_id,
    coalesce(min(effective_date_endorsement - policy_start_date) <= 7, false)::INT
        AS has_endorsement_first_7,
    coalesce(min(claim_date_of_loss - policy_start_date) <= 14, false)::INT AS has_claim_first_14,
    coalesce(max(policy_end_date - claim_date_of_loss) <= 14, false)::INT AS has_claim_last_14
FROM ${clean_transactions}
GROUP BY policy_id
