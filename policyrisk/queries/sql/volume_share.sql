-- The share of all policies per territory and per agency.
SELECT 'territory_code' AS column_name, territory_code::VARCHAR AS code, policies, volume_share
FROM ${territory_tiers}
UNION ALL
SELECT 'agency_code', agency_code, policies, volume_share FROM ${agency_tiers}
