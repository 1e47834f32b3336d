-- uses: holdout_trial as texts, class_scores
SELECT application_id, actual AS actual_use_case_id, use_case_id AS predicted_use_case_id,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY actual) AS share
FROM class_scores
WHERE is_predicted
GROUP BY application_id, actual, use_case_id
