-- The feed in the columns of the extract.
FROM ${feed_transactions}
