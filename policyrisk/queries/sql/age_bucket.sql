-- Each age with its band and its number of raw rows.
SELECT driver_one_age, age_bucket, n_rows
FROM (SELECT DISTINCT driver_one_age, age_bucket FROM ${segmented_rows})
JOIN (
    SELECT coalesce(driver_one_age, 0) AS value, count(*) AS n_rows FROM policy_transactions GROUP BY 1
) ON value IS NOT DISTINCT FROM driver_one_age
