-- The population stability index between the opening rows of the extract and of the feed.
WITH sides AS (
    SELECT false AS is_new, * FROM ${prepared_rows}
    UNION ALL
    SELECT true, * FROM (WITH policy_transactions AS ${feed_transactions} FROM ${prepared_rows})
),
watched AS (
    SELECT
        is_new, rating_program, payplan_description, signing_method, policy_coverages_desc,
        agency_type, term_length::VARCHAR AS term_length, age_bucket, prior_insurance_group,
        garaging_city_bucket
    FROM sides
),
levels AS (
    SELECT column_name, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_old
    FROM watched UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_new)))
    GROUP BY column_name, value
),
shares AS (
    SELECT
        column_name,
        n_old,
        (n_new + 0.5) / sum(n_new + 0.5) OVER (PARTITION BY column_name) AS new_share,
        (n_old + 0.5) / sum(n_old + 0.5) OVER (PARTITION BY column_name) AS old_share
    FROM levels
)
SELECT
    column_name,
    count(n_old) AS n_levels,
    count(*) FILTER (n_old = 0) AS new_levels,
    coalesce(sum((new_share - old_share) * ln(new_share / old_share)), 0) AS psi
FROM (
    SELECT unnest([
        'rating_program', 'payplan_description', 'signing_method', 'policy_coverages_desc',
        'agency_type', 'term_length', 'age_bucket', 'prior_insurance_group', 'garaging_city_bucket'
    ]) AS column_name
)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
