-- The tier of each policy's territories.
SELECT DISTINCT policy_id, territory_code, territory_group FROM ${enriched_rows}
