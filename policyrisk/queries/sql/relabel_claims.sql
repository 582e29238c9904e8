-- The dated transactions with claim rows marked.
SELECT * REPLACE (if(claim_date_of_loss IS NULL, transaction_type, 'claim') AS transaction_type)
FROM ${parse_dates}
