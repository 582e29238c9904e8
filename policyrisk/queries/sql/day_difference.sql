-- Days between the dates of each cleaned row.
SELECT
    policy_id,
    (effective_date_endorsement - policy_start_date)::INT AS endorsement_after_start,
    (claim_date_of_loss - policy_start_date)::INT AS loss_after_start,
    (policy_end_date - claim_date_of_loss)::INT AS loss_before_end,
    (policy_transaction_date - claim_date_of_loss)::INT AS booked_after_loss
FROM ${clean_transactions}
