-- Confusion counts at each cut-off.
WITH decided AS (
    SELECT *, probability >= threshold_pct::DOUBLE / 100 AS predicted
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ${labelled_scores})
)
SELECT
    model_name,
    model_version,
    threshold_pct,
    count(*) FILTER (predicted AND y = 1) AS true_pos,
    count(*) FILTER (predicted AND y = 0) AS false_pos,
    count(*) FILTER (NOT predicted AND y = 1) AS false_neg,
    count(*) FILTER (NOT predicted AND y = 0) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM decided
GROUP BY model_name, model_version, threshold_pct
