SELECT use_case_id, model_name, count(r.model_id) AS matches, min(r.model_id) AS model_id,
       first(model_version ORDER BY r.model_id) AS model_version
FROM (SELECT DISTINCT use_case_id, model_name FROM model_saves)
LEFT JOIN model_registry r USING (use_case_id, model_name)
GROUP BY ALL
