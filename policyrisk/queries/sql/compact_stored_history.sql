-- Compaction leaves the rows of the history as they are.
FROM ${merge_feed_into_history}
