-- Days between the dates of each row that has an endorsement or a loss.
SELECT
    policy_id, policy_start_date, effective_date_endorsement, claim_date_of_loss,
    (effective_date_endorsement - policy_start_date)::INT AS endorsement_after_start,
    (claim_date_of_loss - policy_start_date)::INT AS loss_after_start,
    (policy_end_date - claim_date_of_loss)::INT AS loss_before_end,
    (policy_transaction_date - claim_date_of_loss)::INT AS booked_after_loss,
    if(claim_date_of_loss BETWEEN policy_start_date AND policy_end_date, 1, 0) AS loss_in_term
FROM ${clean_transactions}
WHERE coalesce(effective_date_endorsement, claim_date_of_loss) IS NOT NULL
