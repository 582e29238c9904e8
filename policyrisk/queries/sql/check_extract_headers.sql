-- Each file's column names, and whether they allow loading it.
WITH files AS (
    SELECT
        file_id,
        coalesce(any_value(fields) FILTER (record_no = 0), []) AS header,
        count(*) FILTER (record_no <> 0) AS n_records
    FROM ${record_fields}
    GROUP BY file_id
),
named AS (
    SELECT *, [regexp_replace(lower(word), '[ +-]+', '_', 'g') FOR word IN header] AS column_names
    FROM files
)
SELECT
    file_id,
    column_names,
    list_sort([name FOR name IN [
        'policy_id', 'transaction_type', 'policy_transaction_date', 'policy_start_date',
        'policy_end_date', 'effective_date_endorsement', 'claim_date_of_loss', 'territory_code',
        'agency_code', 'driver_one_age', 'prior_insurance_company', 'garaging_city',
        'garaging_address', 'garaging_address_2', 'written_premium_total',
        'written_premium_incr', 'policy_coverages_desc', 'rating_program', 'term',
        'term_length', 'prior_insurance_limits', 'payplan_description', 'agency_type',
        'commission_type', 'signing_method', 'driver_one_gender', 'driver_one_marital_status',
        'non_renewal_reason', 'policy_coverages_count', 'flag_transfer_discount', 'is_renewal',
        'was_reinstated', 'flagged_for_non_renewal', 'payplan_autopay_required',
        'autopay_enrolled', 'policy_drivers', 'policy_drivers_excluded',
        'policy_drivers_unlicensed', 'policy_drivers_minor', 'flag_excluded_driver',
        'flag_unlicensed', 'flag_minor', 'policy_vehicles', 'usage_index_min',
        'usage_index_max', 'usage_index_avg'
    ] IF NOT list_contains(column_names, name)]) AS missing_columns,
    list_sort(list_distinct([
        name FOR name IN column_names IF len([other FOR other IN column_names IF other = name]) > 1
    ])) AS colliding_columns,
    len(missing_columns) + len(colliding_columns) = 0 AS usable,
    n_records
FROM named
