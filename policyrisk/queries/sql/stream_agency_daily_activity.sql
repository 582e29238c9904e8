-- Messages per day of arrival and agency.
WITH messages AS (
    SELECT DISTINCT ON (message_id)
        received_at::DATE AS received_on,
        lower(agency_code) AS agency_code,
        lower(transaction_type) AS stated,
        CASE
            WHEN regexp_full_match(COLUMNS('date'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                AND NOT ends_with(COLUMNS('date'), '/0000')
            THEN try_strptime(COLUMNS('date'), '%m/%d/%Y')::DATE
        END
    FROM transaction_feed
)
SELECT
    received_on,
    agency_code,
    count(*) AS messages,
    count(*) FILTER (kind IN ('new business', 'renewal')) AS openings,
    count(*) FILTER (kind = 'endorsement') AS endorsements,
    count(*) FILTER (kind = 'claim') AS claims,
    count(*) FILTER (kind = 'cancel') AS cancels,
    count(*) FILTER (received_on - policy_transaction_date > 7) AS late
FROM (SELECT *, if(claim_date_of_loss IS NULL, stated, 'claim') AS kind FROM messages)
GROUP BY received_on, agency_code
