-- Each agency's early events, and how far its early claims lie from the overall rate.
WITH flags AS (SELECT *, avg(has_claim_first_14) OVER () AS p FROM ${policy_event_flags})
SELECT
    agency_code,
    agency_code_group,
    count(*) AS policies,
    count(*) FILTER (policy_id IN ${start_day_cancels}) AS start_day_cancels,
    sum(has_claim_first_14)::BIGINT AS early_claims,
    sum(has_endorsement_first_7)::BIGINT AS early_endorsements,
    if(p IN (0, 1), NULL, (early_claims - count(*) * p) / sqrt(count(*) * p * (1 - p))) AS claim_z
FROM (SELECT DISTINCT policy_id, agency_code FROM ${clean_transactions})
JOIN flags USING (policy_id)
JOIN ${agency_tiers} USING (agency_code)
GROUP BY agency_code, agency_code_group, p
