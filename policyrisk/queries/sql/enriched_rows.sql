-- The enriched table, with the optional input columns.
SELECT
    cleaned.* EXCLUDE (age_bucket, prior_insurance_group, garaging_city_bucket),
    (effective_date_endorsement - policy_start_date)::INT AS diff_effective_date_policy_start,
    has_endorsement_first_7, has_claim_first_14, has_claim_last_14,
    territory_group, age_bucket, prior_insurance_group, agency_code_group, garaging_city_bucket,
    max(if(garaging_address_2 IS NULL, NULL, 1)) OVER (PARTITION BY policy_id)
        AS has_garaging_address_2
FROM ${segmented_rows} AS cleaned
JOIN ${policy_event_flags} USING (policy_id)
LEFT JOIN ${territory_tiers} USING (territory_code)
LEFT JOIN ${agency_tiers} USING (agency_code)
