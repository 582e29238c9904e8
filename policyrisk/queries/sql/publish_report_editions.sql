-- Each policy's rows in the report before 2025 and in the one that includes the feed.
WITH early_scores AS (FROM score_log WHERE scored_at < TIMESTAMP '2025-01-01'),
everything AS (FROM policy_transactions UNION ALL FROM ${feed_transactions}),
editions AS (
    SELECT 'old' AS edition, line FROM (WITH score_log AS (FROM early_scores) FROM ${report_rows}) AS line
    UNION ALL
    SELECT 'new', line FROM (WITH policy_transactions AS (FROM everything) FROM ${report_rows}) AS line
)
SELECT
    line.policy_id AS policy_id,
    CASE
        WHEN bool_and(edition = 'new') THEN 'added'
        WHEN bool_and(edition = 'old') THEN 'removed'
        WHEN list_sort(list(line) FILTER (edition = 'old')) = list_sort(list(line) FILTER (edition = 'new'))
            THEN 'unchanged'
        ELSE 'changed'
    END AS status,
    count(*) FILTER (edition = 'old') AS old_rows,
    count(*) FILTER (edition = 'new') AS new_rows,
    max(line.claim_prediction) FILTER (edition = 'old') AS old_claim_prediction,
    max(line.claim_prediction) FILTER (edition = 'new') AS new_claim_prediction,
    max(line.endorsement_prediction) FILTER (edition = 'old') AS old_endorsement_prediction,
    max(line.endorsement_prediction) FILTER (edition = 'new') AS new_endorsement_prediction
FROM editions
GROUP BY 1
