-- uses: model_metrics, models
SELECT m.use_case_id, list(model_id ORDER BY model_id) AS model_ids,
       list(model_name ORDER BY model_id) AS model_names,
       list(precision_pct ORDER BY model_id) AS precision_pcts,
       list(error_pct ORDER BY model_id) AS error_pcts,
       list(m.efficiency ORDER BY model_id) AS efficiencies
FROM model_metrics m JOIN models USING (model_id)
GROUP BY ALL
