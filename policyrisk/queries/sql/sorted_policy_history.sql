-- Each cleaned row's place in its policy's history.
SELECT
    policy_id,
    row_number() OVER (
        PARTITION BY policy_id ORDER BY policy_transaction_date NULLS LAST, transaction_type NULLS LAST
    ) AS seq_no,
    policy_transaction_date,
    transaction_type
FROM ${clean_transactions}
