-- The transactions with dates in place of month/day/year text.
SELECT
    policy_id,
    transaction_type,
    CASE
        WHEN regexp_full_match(COLUMNS('date'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND NOT ends_with(COLUMNS('date'), '/0000')
        THEN try_strptime(COLUMNS('date'), '%m/%d/%Y')::DATE
    END,
    COLUMNS(lambda name: name NOT LIKE '%date%' AND name NOT IN ('policy_id', 'transaction_type'))
FROM policy_transactions
