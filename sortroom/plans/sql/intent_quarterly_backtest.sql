-- uses: quarter_trials as texts, trial_accuracy
SELECT application_id, trial AS quarter_start, trained, tested, correct, accuracy_pct
FROM trial_accuracy
