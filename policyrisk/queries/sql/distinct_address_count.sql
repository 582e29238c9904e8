-- Different garaging addresses per policy.
SELECT policy_id, garaging_address_count FROM ${claim_history_features}
