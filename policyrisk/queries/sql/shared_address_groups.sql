-- Groups of policies linked by addresses, found by spreading ids along the links.
WITH RECURSIVE identified AS (FROM policy_transactions WHERE policy_id IS NOT NULL),
flags AS (WITH policy_transactions AS (FROM identified) FROM ${policy_event_flags}),
uses AS (
    SELECT DISTINCT policy_id, trim(lower(garaging_address), ' ') AS address
    FROM identified
    WHERE address NOT IN ('', 'unknown', 'same as mailing')
),
links AS (SELECT policy_id AS a, min(policy_id) OVER (PARTITION BY address) AS b FROM uses),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached (policy_id, origin) AS (
    SELECT policy_id, policy_id FROM flags
    UNION
    SELECT b, origin FROM reached JOIN both_ways ON a = policy_id WHERE origin < b
)
SELECT
    policy_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    sum(has_claim_first_14) OVER (PARTITION BY group_id)::BIGINT AS group_early_claims
FROM (SELECT policy_id, min(origin) AS group_id FROM reached GROUP BY policy_id)
JOIN flags USING (policy_id)
