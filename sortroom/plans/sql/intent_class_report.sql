-- uses: holdout_trial as texts, class_scores
WITH sizes AS (
    SELECT use_case_id, application_id, count(*) FILTER (trains) AS trained,
           count(*) FILTER (NOT trains) AS support
    FROM texts
    WHERE application_id IN (SELECT application_id FROM texts WHERE trains)
    GROUP BY ALL
), counted AS (
    SELECT c.*, count(s.use_case_id) AS predicted, count(*) FILTER (actual = c.use_case_id) AS correct
    FROM sizes c LEFT JOIN class_scores s ON s.use_case_id = c.use_case_id AND is_predicted
    GROUP BY ALL
)
SELECT *, coalesce(100 * correct / nullif(predicted, 0), 0) AS precision_pct,
       coalesce(100 * correct / nullif(support, 0), 0) AS recall_pct,
       coalesce(200 * correct / nullif(predicted + support, 0), 0) AS f1_pct,
       coalesce(100 * sum(correct) OVER peers / nullif(sum(support) OVER peers, 0), 0) AS accuracy_pct
FROM counted
WINDOW peers AS (PARTITION BY application_id)
