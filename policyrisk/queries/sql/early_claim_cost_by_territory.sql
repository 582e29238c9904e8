-- Premium, losses and early losses per territory, over rows that differ after cleaning.
WITH losses AS (
    SELECT
        territory_code,
        coalesce(sum(incurred_loss_dcc_total) FILTER (claim_date_of_loss IS NOT NULL), 0) AS incurred,
        coalesce(sum(incurred_loss_dcc_total) FILTER (claim_date_of_loss - policy_start_date <= 14), 0)
            AS early_incurred
    FROM (SELECT DISTINCT * FROM ${clean_transactions})
    GROUP BY territory_code
),
premiums AS (
    SELECT territory_code, sum(written_premium_amt) AS written
    FROM (SELECT DISTINCT * FROM ${prepared_rows})
    GROUP BY territory_code
)
SELECT
    territory_code,
    coalesce(written, 0) AS premium,
    incurred,
    early_incurred,
    if(written > 0, early_incurred / written, NULL) AS early_loss_ratio
FROM losses LEFT JOIN premiums USING (territory_code)
