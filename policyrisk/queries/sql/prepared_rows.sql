-- The prepared table, with all 74 columns.
SELECT
    *,
    CASE
        WHEN written_premium_incr IN (0, written_premium_total) THEN written_premium_total
        WHEN written_premium_incr > 0 THEN written_premium_incr
    END AS written_premium_amt,
    dayname(policy_start_date) AS policy_start_dow,
    monthname(policy_start_date) AS policy_start_month
FROM ${enriched_rows}
JOIN ${claim_history_features} USING (policy_id)
WHERE policy_id NOT IN ${start_day_cancels}
    AND transaction_type IN ('new business', 'renewal')
    AND coalesce(policy_start_date <> policy_end_date, true)
