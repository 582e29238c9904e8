-- The cleaned rows in order of policy and booking date.
SELECT * FROM ${clean_transactions} ORDER BY policy_id, policy_transaction_date NULLS LAST
