-- The prepared table, rebuilt in full from the extract and the feed.
WITH everything AS (FROM policy_transactions UNION ALL FROM ${feed_transactions})
FROM (WITH policy_transactions AS (FROM everything) FROM ${prepare_policies})
