-- Each version's policies in tenths, highest scores first.
WITH tenths AS (
    SELECT
        *,
        ceil(
            10 * row_number() OVER (version ORDER BY probability DESC, policy_id) / count(*) OVER version
        )::INT AS decile
    FROM ${labelled_scores}
    WINDOW version AS (PARTITION BY model_name, model_version)
)
SELECT
    model_name,
    model_version,
    decile,
    count(*) AS policies,
    sum(y)::BIGINT AS positives,
    avg(probability) AS mean_probability,
    positives / policies AS observed_rate,
    sum(positives) OVER (same_version ORDER BY decile) / nullif(sum(positives) OVER same_version, 0)
        AS captured_share
FROM tenths
GROUP BY model_name, model_version, decile
WINDOW same_version AS (PARTITION BY model_name, model_version)
