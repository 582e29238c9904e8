-- Early events and mean premium by segment, with all subtotals.
SELECT
    coalesce(p.age_bucket, 'all') AS age_bucket,
    coalesce(p.garaging_city_bucket, 'all') AS garaging_city_bucket,
    coalesce(p.prior_insurance_group, 'all') AS prior_insurance_group,
    count(*) AS policies,
    sum(has_claim_first_14)::BIGINT AS early_claims,
    sum(has_endorsement_first_7)::BIGINT AS early_endorsements,
    count(*) FILTER (has_claim_first_14 = 1 AND has_endorsement_first_7 = 1) AS both_early,
    avg(has_claim_first_14) AS early_claim_rate,
    avg(written_premium_amt) AS mean_premium
FROM ${policy_first_values} AS p
GROUP BY CUBE (p.age_bucket, p.garaging_city_bucket, p.prior_insurance_group)
HAVING count(*) > 0
