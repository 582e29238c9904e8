-- The prepared rows with both latest scores. A CSV file does not tell empty text from null.
WITH latest AS ${upsert_latest_scores}
SELECT
    prepared.* REPLACE (
        nullif(agency_code, '') AS agency_code,
        nullif(prior_insurance_company, '') AS prior_insurance_company,
        nullif(garaging_city, '') AS garaging_city,
        nullif(garaging_address, '') AS garaging_address,
        nullif(garaging_address_2, '') AS garaging_address_2,
        nullif(policy_coverages_desc, '') AS policy_coverages_desc,
        nullif(rating_program, '') AS rating_program,
        nullif(prior_insurance_limits, '') AS prior_insurance_limits,
        nullif(payplan_description, '') AS payplan_description,
        nullif(agency_type, '') AS agency_type,
        nullif(commission_type, '') AS commission_type,
        nullif(signing_method, '') AS signing_method,
        nullif(driver_one_gender, '') AS driver_one_gender,
        nullif(driver_one_marital_status, '') AS driver_one_marital_status,
        nullif(non_renewal_reason, '') AS non_renewal_reason,
        nullif(claim_coverage, '') AS claim_coverage,
        nullif(claim_status, '') AS claim_status,
        nullif(feature_status, '') AS feature_status
    ),
    claim.probability AS claim_probability,
    (claim.probability > 0.5)::INT AS claim_prediction,
    endorsement.probability AS endorsement_probability,
    (endorsement.probability > 0.5)::INT AS endorsement_prediction
FROM ${prepared_rows} AS prepared
JOIN (FROM latest WHERE model_name = 'claim') AS claim USING (policy_id)
JOIN (FROM latest WHERE model_name = 'endorsement') AS endorsement USING (policy_id)
