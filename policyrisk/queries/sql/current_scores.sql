-- Each policy's latest valid score per model and version.
SELECT policy_id, model_name, model_version, probability
FROM score_log
WHERE policy_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
QUALIFY row_number() OVER (
    PARTITION BY policy_id, model_name, model_version ORDER BY scored_at DESC, score_id DESC
) = 1
