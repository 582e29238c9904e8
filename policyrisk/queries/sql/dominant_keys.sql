-- Policy ids and addresses on at least one row in 2,000.
SELECT key_kind, key_value, count(*) AS approx_rows
FROM (
    SELECT coalesce(policy_id, 0)::VARCHAR AS policy_id, lower(garaging_address) AS garaging_address
    FROM policy_transactions
)
UNPIVOT (key_value FOR key_kind IN (policy_id, garaging_address))
GROUP BY ALL
HAVING count(*) * 2000 >= (SELECT count(*) FROM policy_transactions)
