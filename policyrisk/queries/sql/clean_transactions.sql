-- Distinct rows with filled numbers, lower-case text, real dates and marked claims.
WITH deduplicated AS ${dedup_rows},
filled AS (WITH policy_transactions AS (FROM deduplicated) FROM ${fill_numeric_nulls}),
lowered AS (WITH policy_transactions AS (FROM filled) FROM ${lowercase_strings})
FROM (WITH policy_transactions AS (FROM lowered) FROM ${relabel_claims})
