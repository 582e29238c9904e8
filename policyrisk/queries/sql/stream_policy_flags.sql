-- The flags of the feed's policies, over the extract and the feed.
WITH everything AS (FROM policy_transactions UNION ALL FROM ${feed_transactions})
FROM (
    WITH policy_transactions AS (FROM everything),
    losses AS (SELECT policy_id, min(claim_date_of_loss) AS day FROM ${clean_transactions} GROUP BY 1)
    SELECT flags.*, policy_id IN ${start_day_cancels} AS cancelled_at_start, day AS first_loss_date
    FROM ${policy_event_flags} AS flags JOIN losses USING (policy_id)
)
WHERE policy_id IN (SELECT coalesce(policy_id, 0) FROM transaction_feed)
