-- Five equal-width bands of the number of policies per territory.
WITH cleaned AS ${clean_transactions},
volumes AS (
    SELECT
        territory_code,
        count(DISTINCT policy_id) AS policies,
        min(policies) OVER () AS lo,
        max(policies) OVER () AS hi
    FROM cleaned
    WHERE territory_code IS NOT NULL
    GROUP BY territory_code
)
SELECT
    territory_code,
    policies,
    policies / (SELECT count(DISTINCT policy_id) FROM cleaned) AS volume_share,
    'decile_' || (6 - if(hi = lo, 3, greatest(1, ceil(5 * (policies - lo) / (hi - lo)))))::INT
        AS territory_group
FROM volumes
