-- Early events by month of first start, with a three-month claim rate.
WITH starts AS (
    SELECT
        date_trunc('month', min(policy_start_date))::DATE AS start_month,
        max(has_claim_first_14) AS claimed,
        max(has_endorsement_first_7) AS endorsed
    FROM ${prepared_rows}
    WHERE policy_start_date IS NOT NULL
    GROUP BY policy_id
)
SELECT
    start_month,
    count(*) AS policies,
    sum(claimed)::BIGINT AS early_claims,
    sum(endorsed)::BIGINT AS early_endorsements,
    avg(claimed) AS early_claim_rate,
    sum(early_claims) OVER recent / sum(policies) OVER recent AS claim_rate_3m
FROM starts
GROUP BY start_month
WINDOW recent AS (ORDER BY start_month RANGE INTERVAL 2 MONTH PRECEDING)
