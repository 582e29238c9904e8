-- Changes between two versions of a model, with Spearman's coefficient.
WITH scores AS ${current_scores},
shared AS (
    SELECT
        model_name,
        a.model_version AS old_version,
        b.model_version AS new_version,
        a.probability AS p,
        b.probability AS q
    FROM scores AS a JOIN scores AS b USING (policy_id, model_name)
    WHERE a.model_version < b.model_version
),
ranked AS (
    SELECT
        *,
        (rank() OVER (pair ORDER BY p) + count(*) OVER (pair ORDER BY p)) / 2 AS p_rank,
        (rank() OVER (pair ORDER BY q) + count(*) OVER (pair ORDER BY q)) / 2 AS q_rank
    FROM shared
    WINDOW pair AS (PARTITION BY model_name, old_version, new_version)
)
SELECT
    model_name,
    old_version,
    new_version,
    count(*) AS policies,
    count(*) FILTER (q > 0.5 AND p <= 0.5) AS newly_flagged,
    count(*) FILTER (p > 0.5 AND q <= 0.5) AS no_longer_flagged,
    avg(abs(p - q)) AS mean_abs_change,
    if(min(p) < max(p) AND min(q) < max(q), corr(p_rank, q_rank), NULL) AS rank_correlation
FROM ranked
GROUP BY ALL
