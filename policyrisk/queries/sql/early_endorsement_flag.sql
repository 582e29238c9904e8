-- The early-endorsement flag with the gap that decides it.
SELECT policy_id, min(endorsement_after_start) AS endorsement_after_start, has_endorsement_first_7
FROM ${day_difference} JOIN ${policy_event_flags} USING (policy_id)
GROUP BY ALL
