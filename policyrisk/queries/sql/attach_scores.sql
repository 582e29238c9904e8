-- The report without the optional columns and the counts of drivers and vehicles.
SELECT * EXCLUDE (
    original_inception_date, term_inception_date, expiration_date, effective_date_new_business,
    effective_date_renewal, effective_date_cancel, incurred_loss_dcc_total, claim_coverage,
    claim_status, claim_with_payment, feature_status, feature_with_payment, policy_drivers,
    policy_drivers_excluded, policy_drivers_unlicensed, policy_drivers_minor,
    flag_excluded_driver, flag_unlicensed, flag_minor, policy_vehicles
)
FROM ${report_rows}
