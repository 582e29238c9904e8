-- Endorsement days up to the first loss.
SELECT policy_id, has_claim_first_14, min_endorse_count
FROM ${policy_event_flags} JOIN ${claim_history_features} USING (policy_id)
