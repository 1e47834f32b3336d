-- uses: holdout_trial as texts, class_scores
WITH decided AS (
    SELECT application_id, min_log_odds, use_case_id = actual AS is_right,
           coalesce(log_odds >= min_log_odds - 1e-9, true) AS is_routed
    FROM class_scores, unnest([-8, -4, -2, 0, 2, 4, 8, 16]::DOUBLE[]) cuts(min_log_odds)
    WHERE is_predicted
)
SELECT application_id, min_log_odds, count(*) AS tested,
       count(*) FILTER (is_routed) AS routed,
       count(*) FILTER (is_routed AND is_right) AS correct,
       100 * routed / tested AS routed_pct,
       100 * correct / nullif(routed, 0) AS accuracy_pct
FROM decided
GROUP BY application_id, min_log_odds
