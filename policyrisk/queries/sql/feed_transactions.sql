-- The transaction columns of the feed.
SELECT * EXCLUDE (message_id, received_at) FROM transaction_feed
