-- uses: saved_models
SELECT use_case_id, model_name, inserted, saves, model_version, created, updated,
       save_id AS last_save_id, threshold, efficiency, model_path
FROM saved_models
