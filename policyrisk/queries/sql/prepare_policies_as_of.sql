-- The prepared table from the rows booked until each of three year ends.
WITH booking_days AS (
    SELECT DISTINCT policy_transaction_date AS booked, booking_text
    FROM (
        WITH labelled AS (SELECT *, policy_transaction_date AS booking_text FROM policy_transactions)
        FROM (WITH policy_transactions AS (FROM labelled) FROM ${parse_dates})
    )
),
booked_rows AS (
    SELECT * EXCLUDE booking_text FROM policy_transactions JOIN booking_days ON policy_transaction_date = booking_text
)
SELECT DATE '2022-12-31' AS as_of, * FROM (
    WITH policy_transactions AS (SELECT * EXCLUDE booked FROM booked_rows WHERE booked <= DATE '2022-12-31')
    FROM ${prepare_policies}
)
UNION ALL
SELECT DATE '2023-12-31', * FROM (
    WITH policy_transactions AS (SELECT * EXCLUDE booked FROM booked_rows WHERE booked <= DATE '2023-12-31')
    FROM ${prepare_policies}
)
UNION ALL
SELECT DATE '2024-12-31', * FROM (
    WITH policy_transactions AS (SELECT * EXCLUDE booked FROM booked_rows WHERE booked <= DATE '2024-12-31')
    FROM ${prepare_policies}
)
