-- The premium that each cleaned row wrote.
SELECT
    policy_id,
    written_premium_total,
    written_premium_incr,
    CASE
        WHEN written_premium_incr IN (0, written_premium_total) THEN written_premium_total
        WHEN written_premium_incr > 0 THEN written_premium_incr
    END AS written_premium_amt
FROM ${clean_transactions}
