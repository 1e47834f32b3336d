-- uses: champion_models, model_metrics, holdout_trial as texts, trial_accuracy
WITH tagging AS (
    SELECT application_id, count(*) AS use_case_count, count(model_id) AS served,
           coalesce(sum(annotated), 0)::BIGINT AS annotated,
           coalesce(sum(correct), 0)::BIGINT AS correct, coalesce(sum(total), 0)::BIGINT AS total
    FROM use_cases
    LEFT JOIN champion_models USING (use_case_id)
    LEFT JOIN model_metrics USING (model_id)
    WHERE application_id IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, coalesce(200 * t.correct / nullif(annotated + total, 0), 0) AS efficiency,
       coalesce(tested, 0) AS intent_tested, coalesce(r.correct, 0) AS intent_correct,
       accuracy_pct AS intent_accuracy_pct
FROM tagging t LEFT JOIN trial_accuracy r USING (application_id)
