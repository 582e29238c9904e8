-- Terms with a rise in coverages and an early loss after it. Missing numbers stay null here.
WITH dated AS (
    SELECT *, lower(transaction_type) AS kind, policy_coverages_count AS coverages
    FROM ${parse_dates}
),
opened AS (
    SELECT policy_id, policy_start_date, min(coverages) AS opening_coverages
    FROM dated
    WHERE kind IN ('new business', 'renewal') AND claim_date_of_loss IS NULL
    GROUP BY ALL
),
raised AS (
    SELECT policy_id, policy_start_date, opening_coverages, min(effective_date_endorsement) AS raised_on
    FROM dated JOIN opened USING (policy_id, policy_start_date)
    WHERE coverages > opening_coverages
    GROUP BY ALL
)
SELECT
    policy_id,
    policy_start_date,
    opening_coverages,
    raised_on,
    min(claim_date_of_loss) AS loss_date,
    (loss_date - raised_on)::INT AS days_between
FROM dated JOIN raised USING (policy_id, policy_start_date)
WHERE claim_date_of_loss BETWEEN raised_on AND policy_start_date + 14
GROUP BY policy_id, policy_start_date, opening_coverages, raised_on
