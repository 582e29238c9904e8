-- Each agency's 20 policies with the highest early-claim scores.
SELECT
    agency_code,
    row_number() OVER (PARTITION BY agency_code ORDER BY probability DESC, policy_id)::INT AS queue_no,
    policy_id,
    probability AS claim_probability,
    has_endorsement_first_7
FROM (SELECT DISTINCT agency_code, policy_id, has_endorsement_first_7 FROM ${prepared_rows})
JOIN ${upsert_latest_scores} USING (policy_id)
WHERE model_name = 'claim' AND agency_code IS NOT NULL
QUALIFY queue_no <= 20
