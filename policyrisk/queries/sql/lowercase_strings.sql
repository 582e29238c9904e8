-- The transactions with lower-case text.
SELECT * REPLACE (
    lower(transaction_type) AS transaction_type,
    lower(policy_transaction_date) AS policy_transaction_date,
    lower(policy_start_date) AS policy_start_date,
    lower(policy_end_date) AS policy_end_date,
    lower(effective_date_endorsement) AS effective_date_endorsement,
    lower(claim_date_of_loss) AS claim_date_of_loss,
    lower(original_inception_date) AS original_inception_date,
    lower(term_inception_date) AS term_inception_date,
    lower(expiration_date) AS expiration_date,
    lower(effective_date_new_business) AS effective_date_new_business,
    lower(effective_date_renewal) AS effective_date_renewal,
    lower(effective_date_cancel) AS effective_date_cancel,
    lower(agency_code) AS agency_code,
    lower(prior_insurance_company) AS prior_insurance_company,
    lower(garaging_city) AS garaging_city,
    lower(garaging_address) AS garaging_address,
    lower(garaging_address_2) AS garaging_address_2,
    lower(policy_coverages_desc) AS policy_coverages_desc,
    lower(rating_program) AS rating_program,
    lower(prior_insurance_limits) AS prior_insurance_limits,
    lower(payplan_description) AS payplan_description,
    lower(agency_type) AS agency_type,
    lower(commission_type) AS commission_type,
    lower(signing_method) AS signing_method,
    lower(driver_one_gender) AS driver_one_gender,
    lower(driver_one_marital_status) AS driver_one_marital_status,
    lower(non_renewal_reason) AS non_renewal_reason,
    lower(claim_coverage) AS claim_coverage,
    lower(claim_status) AS claim_status,
    lower(feature_status) AS feature_status
)
FROM policy_transactions
