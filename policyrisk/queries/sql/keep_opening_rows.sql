-- The cleaned rows that open a real term.
SELECT *
FROM ${clean_transactions}
WHERE transaction_type IN ('new business', 'renewal')
    AND coalesce(policy_start_date <> policy_end_date, true)
