-- Cleaned rows with the buckets of age, prior insurer and city.
SELECT
    *,
    CASE
        WHEN driver_one_age < 30 THEN 'less_than_30'
        WHEN driver_one_age >= 70 THEN 'greater_than_70'
        ELSE (driver_one_age // 10 * 10) || '_to_' || (driver_one_age // 10 * 10 + 10)
    END AS age_bucket,
    CASE
        WHEN prior_insurance_company IN (
            'windhaven', 'infinity', 'united auto', 'quillmere auto', 'ocean harbor', 'progressive'
        ) THEN replace(prior_insurance_company, ' ', '_')
        ELSE 'other'
    END AS prior_insurance_group,
    CASE
        WHEN garaging_city = 'miami' THEN 'miami'
        WHEN garaging_city IN (
            'hialeah', 'homestead', 'miami gardens', 'hollywood', 'opa locka', 'pembroke pines',
            'miramar', 'fort lauderdale', 'coral springs'
        ) THEN 'medium_vol_city'
        ELSE 'low_vol_city'
    END AS garaging_city_bucket
FROM ${clean_transactions}
