-- Each policy's latest valid score per model.
SELECT policy_id, model_name, score_id, model_version, scored_at::DATE AS scored_on, probability
FROM score_log
WHERE policy_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
QUALIFY row_number() OVER (PARTITION BY policy_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1
