-- The tier of each policy's agencies.
SELECT DISTINCT policy_id, agency_code, agency_code_group FROM ${enriched_rows}
