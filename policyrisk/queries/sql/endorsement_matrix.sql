-- The endorsement model's part of the claims matrix.
SELECT
    policy_id,
    policy_coverages_count, flag_transfer_discount, is_renewal, was_reinstated,
    flagged_for_non_renewal, payplan_autopay_required, autopay_enrolled, policy_drivers,
    policy_drivers_excluded, policy_drivers_unlicensed, policy_drivers_minor,
    flag_excluded_driver, flag_unlicensed, flag_minor, policy_vehicles, usage_index_min,
    usage_index_max, usage_index_avg, has_endorsement_first_7, written_premium_amt,
    has_garaging_address_2,
    [name FOR name IN indicators IF NOT starts_with(name, 'non_renewal_reason_')] AS indicators
FROM ${claims_matrix}
