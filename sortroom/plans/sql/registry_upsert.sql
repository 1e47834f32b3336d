-- uses: saved_models
SELECT * FROM model_registry WHERE model_id NOT IN (SELECT model_id FROM saved_models)
UNION ALL
SELECT model_id, model_name, 'Using the Old Parameters itself', threshold, precision_percentage,
       efficiency, recall_percentage, model_version, true, created, updated, use_case_id, model_path,
       evaluation_score, model_matrix, model_summary
FROM saved_models
