-- Accuracy, AUC by the rank-sum formula, Brier score and log loss of each version.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_name, model_version ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_name, model_version, probability) - 1) / 2 AS mean_rank
    FROM ${labelled_scores}
)
SELECT
    model_name,
    model_version,
    count(*) AS policies,
    sum(y)::BIGINT AS positives,
    avg(((probability > 0.5) = (y = 1))::INT) AS accuracy,
    (sum(y * mean_rank) - positives * (positives + 1) / 2)
        / nullif(positives * (policies - positives), 0) AS auc,
    avg((probability - y) ^ 2) AS brier,
    avg(-ln(greatest(if(y = 1, probability, 1 - probability), 1e-15))) AS log_loss
FROM ranked
GROUP BY model_name, model_version
