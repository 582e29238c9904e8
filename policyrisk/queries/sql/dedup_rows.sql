-- The transactions without exact copies.
SELECT DISTINCT * FROM policy_transactions
