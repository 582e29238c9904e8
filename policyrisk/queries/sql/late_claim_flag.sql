-- The late-claim flag with the gap that decides it.
SELECT policy_id, max(loss_before_end) AS loss_before_end, has_claim_last_14
FROM ${day_difference} JOIN ${policy_event_flags} USING (policy_id)
GROUP BY ALL
