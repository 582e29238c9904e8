-- Endorsement days up to the first and last loss, and distinct addresses, per policy.
WITH history AS (
    SELECT
        *,
        min(claim_date_of_loss) OVER (PARTITION BY policy_id) AS first_loss,
        max(claim_date_of_loss) OVER (PARTITION BY policy_id) AS last_loss,
        effective_date_endorsement AS day
    FROM ${clean_transactions} JOIN ${policy_event_flags} USING (policy_id)
)
SELECT
    policy_id,
    CASE WHEN max(has_claim_first_14) = 1 AND count(day) > 0
        THEN count(DISTINCT day) FILTER (day <= first_loss) END::INT AS min_endorse_count,
    CASE WHEN max(has_claim_last_14) = 1 AND count(day) > 0
        THEN count(DISTINCT day) FILTER (day <= last_loss) END::INT AS max_endorse_count,
    count(DISTINCT garaging_address)::INT AS garaging_address_count
FROM history
GROUP BY policy_id
