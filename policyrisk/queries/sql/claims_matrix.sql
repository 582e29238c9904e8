-- The claim model's whole numbers and its list of indicators.
WITH numbers AS (
    SELECT
        policy_id,
        policy_coverages_count, flag_transfer_discount, is_renewal, was_reinstated,
        flagged_for_non_renewal, payplan_autopay_required, has_garaging_address_2,
        has_endorsement_first_7, autopay_enrolled, policy_drivers, policy_drivers_excluded,
        policy_drivers_unlicensed, policy_drivers_minor, flag_excluded_driver, flag_unlicensed,
        flag_minor, policy_vehicles, usage_index_min, usage_index_max, usage_index_avg,
        written_premium_amt, min_endorse_count, max_endorse_count, garaging_address_count,
        has_claim_first_14, has_claim_last_14
    FROM ${policy_first_values}
),
lists AS (
    SELECT
        policy_id,
        list_sort(list(column_name || '_' || level_value) FILTER (level_value IS NOT NULL))
            AS indicators
    FROM ${policy_levels}
    GROUP BY policy_id
)
SELECT policy_id, trunc(coalesce(COLUMNS(numbers.* EXCLUDE policy_id), 0))::BIGINT, indicators
FROM numbers JOIN lists USING (policy_id)
