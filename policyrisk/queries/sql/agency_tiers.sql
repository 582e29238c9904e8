-- Five equal-width bands of the number of policies per agency.
WITH cleaned AS ${clean_transactions},
volumes AS (
    SELECT
        agency_code,
        count(DISTINCT policy_id) AS policies,
        min(policies) OVER () AS lo,
        max(policies) OVER () AS hi
    FROM cleaned
    WHERE agency_code IS NOT NULL
    GROUP BY agency_code
)
SELECT
    agency_code,
    policies,
    policies / (SELECT count(DISTINCT policy_id) FROM cleaned) AS volume_share,
    'decile_' || (6 - if(hi = lo, 3, greatest(1, ceil(5 * (policies - lo) / (hi - lo)))))::INT
        AS agency_code_group
FROM volumes
