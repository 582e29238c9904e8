-- Each city with its bucket and its number of raw rows.
SELECT garaging_city, garaging_city_bucket, n_rows
FROM (SELECT DISTINCT garaging_city, garaging_city_bucket FROM ${segmented_rows})
JOIN (
    SELECT lower(garaging_city) AS value, count(*) AS n_rows FROM policy_transactions GROUP BY 1
) ON value IS NOT DISTINCT FROM garaging_city
