-- uses: holdout_trial as texts, class_scores
SELECT example_id, use_case_id, application_id, log_odds, is_predicted FROM class_scores
