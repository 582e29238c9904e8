-- The early-claim flag with the gap that decides it.
SELECT policy_id, min(loss_after_start) AS loss_after_start, has_claim_first_14
FROM ${day_difference} JOIN ${policy_event_flags} USING (policy_id)
GROUP BY ALL
