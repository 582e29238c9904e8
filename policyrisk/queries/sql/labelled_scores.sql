-- The current scores of known policies, with the outcome that each tried to predict.
SELECT
    model_name, model_version, policy_id, probability,
    if(model_name = 'claim', has_claim_first_14, has_endorsement_first_7) AS y
FROM ${current_scores} JOIN ${policy_event_flags} USING (policy_id)
WHERE model_name IN ('claim', 'endorsement')
