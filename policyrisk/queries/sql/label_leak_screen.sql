-- Each feature of the claim model against its label, with all zeros written out.
WITH matrix AS ${claims_matrix},
vocabulary AS (SELECT list(DISTINCT name) FROM (SELECT unnest(indicators) AS name FROM matrix)),
cells AS (
    SELECT has_claim_first_14 AS y, feature, x
    FROM matrix UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (
        policy_id, indicators, has_claim_first_14, has_claim_last_14, max_endorse_count
    ))))
    UNION ALL
    SELECT has_claim_first_14, feature, list_contains(indicators, feature)::INT
    FROM (SELECT has_claim_first_14, indicators, unnest((FROM vocabulary)) AS feature FROM matrix)
)
SELECT
    feature,
    count(*) FILTER (x <> 0) AS nonzero_policies,
    count(*) FILTER (x <> 0 AND y = 1) AS nonzero_positives,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    nonzero_policies >= 20 AND nonzero_policies = nonzero_positives AS suspect
FROM cells
GROUP BY feature
