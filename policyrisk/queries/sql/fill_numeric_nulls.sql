-- The transactions with 0 for null and NaN numbers.
SELECT * REPLACE (
    coalesce(policy_id, 0) AS policy_id,
    coalesce(territory_code, 0) AS territory_code,
    coalesce(driver_one_age, 0) AS driver_one_age,
    if(NOT isnan(written_premium_total), written_premium_total, 0) AS written_premium_total,
    if(NOT isnan(written_premium_incr), written_premium_incr, 0) AS written_premium_incr,
    coalesce(term, 0) AS term,
    coalesce(term_length, 0) AS term_length,
    coalesce(policy_coverages_count, 0) AS policy_coverages_count,
    coalesce(flag_transfer_discount, 0) AS flag_transfer_discount,
    coalesce(is_renewal, 0) AS is_renewal,
    coalesce(was_reinstated, 0) AS was_reinstated,
    coalesce(flagged_for_non_renewal, 0) AS flagged_for_non_renewal,
    coalesce(payplan_autopay_required, 0) AS payplan_autopay_required,
    coalesce(autopay_enrolled, 0) AS autopay_enrolled,
    coalesce(policy_drivers, 0) AS policy_drivers,
    coalesce(policy_drivers_excluded, 0) AS policy_drivers_excluded,
    coalesce(policy_drivers_unlicensed, 0) AS policy_drivers_unlicensed,
    coalesce(policy_drivers_minor, 0) AS policy_drivers_minor,
    coalesce(flag_excluded_driver, 0) AS flag_excluded_driver,
    coalesce(flag_unlicensed, 0) AS flag_unlicensed,
    coalesce(flag_minor, 0) AS flag_minor,
    coalesce(policy_vehicles, 0) AS policy_vehicles,
    if(NOT isnan(usage_index_min), usage_index_min, 0) AS usage_index_min,
    if(NOT isnan(usage_index_max), usage_index_max, 0) AS usage_index_max,
    if(NOT isnan(usage_index_avg), usage_index_avg, 0) AS usage_index_avg,
    if(NOT isnan(incurred_loss_dcc_total), incurred_loss_dcc_total, 0) AS incurred_loss_dcc_total,
    coalesce(claim_with_payment, 0) AS claim_with_payment,
    coalesce(feature_with_payment, 0) AS feature_with_payment
)
FROM policy_transactions
