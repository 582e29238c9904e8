-- Each policy's level of each category as text, null included, with the policy's labels.
SELECT *
FROM (
    SELECT
        policy_id, has_claim_first_14, has_endorsement_first_7,
        COLUMNS([
            'transaction_type', 'policy_start_dow', 'policy_start_month',
            'policy_coverages_desc', 'rating_program', 'term', 'term_length',
            'prior_insurance_limits', 'non_renewal_reason', 'payplan_description',
            'agency_type', 'commission_type', 'signing_method', 'driver_one_gender',
            'driver_one_marital_status', 'territory_group', 'age_bucket',
            'prior_insurance_group', 'agency_code_group', 'garaging_city_bucket'
        ])::VARCHAR
    FROM ${policy_first_values}
)
UNPIVOT INCLUDE NULLS (
    level_value FOR column_name IN (
        COLUMNS(* EXCLUDE (policy_id, has_claim_first_14, has_endorsement_first_7))
    )
)
