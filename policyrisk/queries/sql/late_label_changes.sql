-- Flags that differ once the feed is counted too.
WITH everything AS (FROM policy_transactions UNION ALL FROM ${feed_transactions}),
earlier AS ${policy_event_flags},
later AS (WITH policy_transactions AS (FROM everything) FROM ${policy_event_flags})
SELECT policy_id, flag_name, old_value, new_value
FROM (FROM earlier UNPIVOT (old_value FOR flag_name IN (COLUMNS('^has_'))))
JOIN (FROM later UNPIVOT (new_value FOR flag_name IN (COLUMNS('^has_')))) USING (policy_id, flag_name)
WHERE old_value <> new_value
