-- Exact and near copies per policy.
WITH cleaned AS ${clean_transactions},
stored AS (SELECT coalesce(policy_id, 0) AS policy_id, count(*) AS raw_rows FROM policy_transactions GROUP BY 1),
exact AS (SELECT policy_id, count(*) AS distinct_rows FROM cleaned GROUP BY 1),
near AS (SELECT policy_id, count(*) AS cleaned_rows FROM (SELECT DISTINCT * FROM cleaned) GROUP BY 1)
SELECT *, raw_rows - distinct_rows AS exact_copies, distinct_rows - cleaned_rows AS near_copies
FROM stored JOIN exact USING (policy_id) JOIN near USING (policy_id)
WHERE exact_copies > 0 OR near_copies > 0
