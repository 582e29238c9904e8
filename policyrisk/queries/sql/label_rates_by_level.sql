-- Early-event rates per level of each category.
SELECT
    column_name,
    level_value,
    count(*) AS policies,
    avg(has_claim_first_14) AS early_claim_rate,
    avg(has_endorsement_first_7) AS early_endorsement_rate,
    early_claim_rate / (SELECT nullif(avg(has_claim_first_14), 0) FROM ${policy_first_values})
        AS claim_lift
FROM ${policy_levels}
GROUP BY column_name, level_value
