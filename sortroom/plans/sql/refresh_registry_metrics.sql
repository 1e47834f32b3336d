-- uses: model_metrics
SELECT r.model_id, m.model_id IS NOT NULL AS refreshed, model_version, r.threshold,
       coalesce(precision_pct, precision_percentage) AS precision_percentage,
       coalesce(m.efficiency, r.efficiency) AS efficiency,
       coalesce(error_pct, recall_percentage) AS recall_percentage,
       r.efficiency AS previous_efficiency
FROM model_registry r
LEFT JOIN (FROM model_metrics SEMI JOIN predicted_docs USING (model_id)) m ON m.model_id = r.model_id
