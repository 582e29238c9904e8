-- The records that are not refused, as typed transactions.
WITH records AS (
    SELECT map(list(column_name ORDER BY column_no), list(value ORDER BY column_no)) AS cell
    FROM ${record_cells} ANTI JOIN ${rejected_extract_records} USING (file_id, record_no)
    GROUP BY file_id, record_no
)
SELECT
    cell['policy_id']::BIGINT AS policy_id,
    cell['transaction_type'] AS transaction_type,
    cell['policy_transaction_date'] AS policy_transaction_date,
    cell['policy_start_date'] AS policy_start_date,
    cell['policy_end_date'] AS policy_end_date,
    cell['effective_date_endorsement'] AS effective_date_endorsement,
    cell['claim_date_of_loss'] AS claim_date_of_loss,
    cell['original_inception_date'] AS original_inception_date,
    cell['term_inception_date'] AS term_inception_date,
    cell['expiration_date'] AS expiration_date,
    cell['effective_date_new_business'] AS effective_date_new_business,
    cell['effective_date_renewal'] AS effective_date_renewal,
    cell['effective_date_cancel'] AS effective_date_cancel,
    cell['territory_code']::INT AS territory_code,
    cell['agency_code'] AS agency_code,
    cell['driver_one_age']::INT AS driver_one_age,
    cell['prior_insurance_company'] AS prior_insurance_company,
    cell['garaging_city'] AS garaging_city,
    cell['garaging_address'] AS garaging_address,
    cell['garaging_address_2'] AS garaging_address_2,
    cell['written_premium_total']::DOUBLE AS written_premium_total,
    cell['written_premium_incr']::DOUBLE AS written_premium_incr,
    cell['policy_coverages_desc'] AS policy_coverages_desc,
    cell['rating_program'] AS rating_program,
    cell['term']::INT AS term,
    cell['term_length']::INT AS term_length,
    cell['prior_insurance_limits'] AS prior_insurance_limits,
    cell['payplan_description'] AS payplan_description,
    cell['agency_type'] AS agency_type,
    cell['commission_type'] AS commission_type,
    cell['signing_method'] AS signing_method,
    cell['driver_one_gender'] AS driver_one_gender,
    cell['driver_one_marital_status'] AS driver_one_marital_status,
    cell['non_renewal_reason'] AS non_renewal_reason,
    cell['policy_coverages_count']::INT AS policy_coverages_count,
    cell['flag_transfer_discount']::INT AS flag_transfer_discount,
    cell['is_renewal']::INT AS is_renewal,
    cell['was_reinstated']::INT AS was_reinstated,
    cell['flagged_for_non_renewal']::INT AS flagged_for_non_renewal,
    cell['payplan_autopay_required']::INT AS payplan_autopay_required,
    cell['autopay_enrolled']::INT AS autopay_enrolled,
    cell['policy_drivers']::INT AS policy_drivers,
    cell['policy_drivers_excluded']::INT AS policy_drivers_excluded,
    cell['policy_drivers_unlicensed']::INT AS policy_drivers_unlicensed,
    cell['policy_drivers_minor']::INT AS policy_drivers_minor,
    cell['flag_excluded_driver']::INT AS flag_excluded_driver,
    cell['flag_unlicensed']::INT AS flag_unlicensed,
    cell['flag_minor']::INT AS flag_minor,
    cell['policy_vehicles']::INT AS policy_vehicles,
    cell['usage_index_min']::DOUBLE AS usage_index_min,
    cell['usage_index_max']::DOUBLE AS usage_index_max,
    cell['usage_index_avg']::DOUBLE AS usage_index_avg,
    cell['incurred_loss_dcc_total']::DOUBLE AS incurred_loss_dcc_total,
    cell['claim_coverage'] AS claim_coverage,
    cell['claim_status'] AS claim_status,
    cell['claim_with_payment']::INT AS claim_with_payment,
    cell['feature_status'] AS feature_status,
    cell['feature_with_payment']::INT AS feature_with_payment
FROM records
