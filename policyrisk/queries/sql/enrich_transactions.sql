-- The enriched table without the optional input columns.
SELECT * EXCLUDE (
    original_inception_date, term_inception_date, expiration_date, effective_date_new_business,
    effective_date_renewal, effective_date_cancel, incurred_loss_dcc_total, claim_coverage,
    claim_status, claim_with_payment, feature_status, feature_with_payment
)
FROM ${enriched_rows}
