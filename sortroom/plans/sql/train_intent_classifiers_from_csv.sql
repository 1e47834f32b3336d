-- uses: csv_trial as texts, class_scores
SELECT t.example_id AS record_id, t.application_id, t.use_case_id,
       s.use_case_id AS predicted_use_case_id, log_odds
FROM texts t LEFT JOIN class_scores s ON s.example_id = t.example_id AND is_predicted
WHERE NOT trains
