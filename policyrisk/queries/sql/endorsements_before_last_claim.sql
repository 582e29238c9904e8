-- Endorsement days up to the last loss.
SELECT policy_id, has_claim_last_14, max_endorse_count
FROM ${policy_event_flags} JOIN ${claim_history_features} USING (policy_id)
