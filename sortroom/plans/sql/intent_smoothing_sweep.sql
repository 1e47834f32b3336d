-- uses: smoothing_trials as texts, trial_accuracy
SELECT application_id, trial::INT AS grid_index, alpha, tested, tested - correct AS errors,
       row_number() OVER (PARTITION BY application_id ORDER BY correct DESC, trial) = 1 AS is_best
FROM trial_accuracy JOIN (SELECT DISTINCT trial, alpha FROM texts) USING (trial)
