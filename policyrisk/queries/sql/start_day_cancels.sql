-- The policies that were cancelled on the day they started.
SELECT DISTINCT policy_id
FROM ${clean_transactions}
WHERE transaction_type = 'cancel' AND policy_transaction_date = policy_start_date
