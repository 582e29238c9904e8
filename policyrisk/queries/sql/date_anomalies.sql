-- Rows with invalid or out-of-term dates, per policy and rule.
WITH unreadable AS (
    SELECT
        coalesce(policy_id, 0) AS policy_id,
        COLUMNS('date') IS NOT NULL AND (
            regexp_full_match(COLUMNS('date'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND year(try_strptime(COLUMNS('date'), '%m/%d/%Y')) > 0
        ) IS NOT TRUE
    FROM (SELECT DISTINCT * FROM policy_transactions)
),
tests AS (
    SELECT policy_id, 'invalid_date' AS rule_name, greatest(*COLUMNS('date')) AS broken
    FROM unreadable
    UNION ALL
    SELECT *
    FROM (
        SELECT
            policy_id,
            policy_end_date <= policy_start_date AS empty_term,
            claim_date_of_loss < policy_start_date AS loss_before_start,
            claim_date_of_loss > policy_end_date AS loss_after_end,
            effective_date_endorsement < policy_start_date AS endorsement_before_start,
            effective_date_endorsement > policy_end_date AS endorsement_after_end
        FROM ${clean_transactions}
    )
    UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE policy_id)))
)
SELECT policy_id, rule_name, count(*) AS n_rows FROM tests WHERE broken GROUP BY ALL
