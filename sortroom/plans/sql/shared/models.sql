SELECT * REPLACE (coalesce(threshold, 0.1) AS threshold)
FROM model_registry
WHERE use_case_id IS NOT NULL
