-- Whether a policy ever had a second address line.
SELECT DISTINCT policy_id, has_garaging_address_2 FROM ${enriched_rows}
