-- The feed's distinct transactions, cleaned.
WITH policy_transactions AS ${feed_transactions}
FROM ${clean_transactions}
