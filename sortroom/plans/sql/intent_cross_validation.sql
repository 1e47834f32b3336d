-- uses: fold_trials as texts, trial_accuracy
SELECT application_id, trial::INT AS fold, trained, tested, correct, accuracy_pct FROM trial_accuracy
