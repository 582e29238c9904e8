-- The transactions after a trip through CSV, which does not tell empty text from null.
SELECT * REPLACE (
    nullif(transaction_type, '') AS transaction_type,
    nullif(policy_transaction_date, '') AS policy_transaction_date,
    nullif(policy_start_date, '') AS policy_start_date,
    nullif(policy_end_date, '') AS policy_end_date,
    nullif(effective_date_endorsement, '') AS effective_date_endorsement,
    nullif(claim_date_of_loss, '') AS claim_date_of_loss,
    nullif(original_inception_date, '') AS original_inception_date,
    nullif(term_inception_date, '') AS term_inception_date,
    nullif(expiration_date, '') AS expiration_date,
    nullif(effective_date_new_business, '') AS effective_date_new_business,
    nullif(effective_date_renewal, '') AS effective_date_renewal,
    nullif(effective_date_cancel, '') AS effective_date_cancel,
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
)
FROM policy_transactions
