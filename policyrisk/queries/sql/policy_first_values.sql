-- The earliest known value of each model column, per policy.
WITH model_columns AS (
    SELECT
        policy_id,
        policy_transaction_date AS booked,
        transaction_type, policy_start_dow, policy_start_month, policy_coverages_desc,
        policy_coverages_count, flag_transfer_discount, rating_program, term, term_length,
        is_renewal, prior_insurance_limits, was_reinstated, flagged_for_non_renewal,
        non_renewal_reason, payplan_description, payplan_autopay_required,
        has_garaging_address_2, has_endorsement_first_7, autopay_enrolled, agency_type,
        commission_type, signing_method, policy_drivers, policy_drivers_excluded,
        policy_drivers_unlicensed, policy_drivers_minor, flag_excluded_driver, flag_unlicensed,
        flag_minor, driver_one_gender, driver_one_marital_status, policy_vehicles,
        usage_index_min, usage_index_max, usage_index_avg, territory_group, age_bucket,
        prior_insurance_group, agency_code_group, garaging_city_bucket, written_premium_amt,
        min_endorse_count, max_endorse_count, garaging_address_count, has_claim_first_14,
        has_claim_last_14
    FROM ${prepared_rows}
)
SELECT
    policy_id,
    arg_min(
        COLUMNS(* EXCLUDE (policy_id, booked)),
        (coalesce(booked, 'infinity'::DATE), COLUMNS(* EXCLUDE (policy_id, booked)))
    )
FROM model_columns
GROUP BY policy_id
