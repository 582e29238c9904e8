-- Each prior insurer with its group and its number of raw rows.
SELECT prior_insurance_company, prior_insurance_group, n_rows
FROM (SELECT DISTINCT prior_insurance_company, prior_insurance_group FROM ${segmented_rows})
JOIN (
    SELECT lower(prior_insurance_company) AS value, count(*) AS n_rows FROM policy_transactions GROUP BY 1
) ON value IS NOT DISTINCT FROM prior_insurance_company
