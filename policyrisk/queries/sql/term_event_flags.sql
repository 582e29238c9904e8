-- The event flags of each term.
WITH terms AS (
    SELECT
        policy_id,
        policy_start_date,
        if(min(effective_date_endorsement) - policy_start_date <= 7, 1, 0) AS has_endorsement_first_7,
        if(min(claim_date_of_loss) - policy_start_date <= 14, 1, 0) AS has_claim_first_14,
        if(max(policy_end_date - claim_date_of_loss) <= 14, 1, 0) AS has_claim_last_14
    FROM ${clean_transactions}
    WHERE policy_start_date IS NOT NULL
    GROUP BY policy_id, policy_start_date
)
SELECT
    policy_id,
    policy_start_date,
    row_number() OVER earlier::INT AS term_no,
    COLUMNS('^has_'),
    coalesce(sum(has_claim_first_14) OVER earlier, 0)::INT AS earlier_early_claims
FROM terms
WINDOW earlier AS (
    PARTITION BY policy_id ORDER BY policy_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
