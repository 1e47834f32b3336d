-- uses: class_scores
SELECT application_id, trial, trained, count(*) AS tested,
       count(*) FILTER (actual = use_case_id) AS correct,
       100 * count(*) FILTER (actual = use_case_id) / count(*) AS accuracy_pct
FROM class_scores
WHERE is_predicted
GROUP BY ALL
