-- Per model with valid saves: the last of them, and what all of them make of its registry row.
-- uses: model_path_suffix, registry_lookup
WITH valid AS (
    SELECT DISTINCT *, (saved_text || '+00')::TIMESTAMPTZ AS updated
    FROM model_saves JOIN model_path_suffix USING (save_id)
    WHERE NOT rejected
), newest AS (
    SELECT *, count(*) OVER model AS saves, min(updated) OVER model AS first_time,
           min((saved_at, save_id)) OVER model AS first_save
    FROM valid
    WINDOW model AS (PARTITION BY use_case_id, model_name)
    QUALIFY row_number() OVER (model ORDER BY saved_at DESC, save_id DESC) = 1
)
SELECT s.*, matches = 0 AS inserted,
       coalesce(known.model_id, (SELECT coalesce(max(model_id), 0) FROM model_registry)
                + row_number() OVER (PARTITION BY matches = 0 ORDER BY first_save)) AS model_id,
       (CASE WHEN matches = 0 THEN 0.9 ELSE known.model_version END + 0.1 * saves)::DECIMAL(10, 1)
           AS model_version,
       CASE WHEN matches = 0 THEN first_time ELSE r.created END AS created
FROM newest s
JOIN registry_lookup known USING (use_case_id, model_name)
LEFT JOIN model_registry r ON r.model_id = known.model_id
