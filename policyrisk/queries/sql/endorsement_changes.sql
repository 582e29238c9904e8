-- Each term's value of a column after an endorsement day, where it differs from the one before.
WITH dated AS (FROM ${parse_dates} WHERE policy_id IS NOT NULL AND policy_start_date IS NOT NULL),
cells AS (
    SELECT
        *,
        unnest(['garaging_address', 'territory_code', 'agency_code', 'policy_coverages_desc', 'policy_vehicles'])
            AS column_name,
        unnest([
            lower(garaging_address), territory_code::VARCHAR, lower(agency_code),
            lower(policy_coverages_desc), policy_vehicles::VARCHAR
        ]) AS text,
        unnest([0, territory_code, 0, 0, policy_vehicles]) AS number
    FROM dated
    WHERE effective_date_endorsement IS NOT NULL
        OR lower(transaction_type) IN ('new business', 'renewal') AND claim_date_of_loss IS NULL
),
states AS (
    SELECT
        policy_id, policy_start_date, effective_date_endorsement, column_name,
        first(text ORDER BY policy_transaction_date DESC NULLS LAST, number, text) AS state
    FROM cells
    WHERE text IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE state,
    lag(state) OVER (
        PARTITION BY policy_id, policy_start_date, column_name ORDER BY effective_date_endorsement NULLS FIRST
    ) AS old_value,
    state AS new_value,
    effective_date_endorsement - policy_start_date <= 7 AS is_early
FROM states
QUALIFY old_value <> new_value
