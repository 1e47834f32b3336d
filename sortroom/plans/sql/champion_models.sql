-- uses: model_metrics, models
SELECT m.use_case_id, count(*) OVER (PARTITION BY m.use_case_id) AS candidates, model_id, model_name,
       m.efficiency, lead(model_id) OVER merit AS runner_up_id,
       lead(m.efficiency) OVER merit AS runner_up_efficiency
FROM model_metrics m JOIN models USING (model_id)
WHERE status
WINDOW merit AS (
    PARTITION BY m.use_case_id ORDER BY correct / greatest(annotated + total, 1) DESC, model_id)
QUALIFY row_number() OVER merit = 1
