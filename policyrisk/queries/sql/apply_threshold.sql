-- Decisions at the cut-off 0.3.
SELECT DISTINCT ON (score_id)
    score_id, policy_id, model_name, probability,
    if(probability >= 0.3 AND NOT isnan(probability), 1, 0) AS prediction
FROM score_log
