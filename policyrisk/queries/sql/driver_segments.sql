-- Each policy's distinct ages, prior insurers and cities, with their buckets.
SELECT DISTINCT
    policy_id, driver_one_age, prior_insurance_company, garaging_city,
    age_bucket, prior_insurance_group, garaging_city_bucket
FROM ${segmented_rows}
