-- The weekday and month of each cleaned row's start.
SELECT
    policy_id,
    policy_start_date,
    dayname(policy_start_date) AS policy_start_dow,
    monthname(policy_start_date) AS policy_start_month
FROM ${clean_transactions}
