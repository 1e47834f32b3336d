-- uses: entity_cells, label_sets, models
WITH axis AS (
    SELECT model_id, label FROM models JOIN label_sets USING (use_case_id)
    UNION ALL
    SELECT model_id, 'others' FROM models
), square AS (
    SELECT model_id, r.label AS row_label, c.label AS column_label
    FROM axis r JOIN axis c USING (model_id)
), entries AS (
    SELECT DISTINCT * EXCLUDE (score) FROM entity_cells WHERE is_kept
)
SELECT model_id, row_label, column_label, count(*) FILTER (scope = 'document') AS n,
       count(*) FILTER (scope = 'corpus') AS corpus_n
FROM square LEFT JOIN entries USING (model_id, row_label, column_label)
GROUP BY ALL
