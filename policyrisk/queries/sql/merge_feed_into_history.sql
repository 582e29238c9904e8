-- The distinct transactions of both sources, with the first message of those that only the feed has.
WITH everything AS (
    SELECT *, NULL::BIGINT AS message_id FROM policy_transactions
    UNION ALL BY NAME
    SELECT * EXCLUDE received_at FROM transaction_feed
)
SELECT * EXCLUDE message_id, first(message_id ORDER BY message_id NULLS FIRST) AS first_message_id
FROM everything
GROUP BY ALL
