-- The cleaned rows of policies that were not cancelled on their start day.
SELECT * FROM ${clean_transactions} WHERE policy_id NOT IN ${start_day_cancels}
