-- uses: kept_entities, gold_spans, label_sets, models
WITH first_matches AS (
    SELECT * FROM gold_spans
    QUALIFY 1 = row_number() OVER (
        PARTITION BY use_case_id, ent_text, start_pos, end_pos, label ORDER BY example_id, ent_pos)
), judged AS (
    SELECT e.*, bool_or(known.spans IS NOT NULL) AS is_annotated,
           coalesce(bool_or(g.label = e.label), false) AS is_predicted,
           last(g.label ORDER BY g.example_id, g.ent_pos) AS last_label
    FROM kept_entities e
    JOIN models m ON m.model_id = e.model_id
    LEFT JOIN label_sets known ON known.use_case_id = m.use_case_id AND known.label = e.label
    LEFT JOIN first_matches g ON g.use_case_id = m.use_case_id AND g.ent_text = e.ent_text
        AND g.start_pos = e.start_pos AND g.end_pos = e.end_pos
    GROUP BY ALL
)
SELECT prediction_id, beam_pos, ent_pos, model_id, is_annotated, is_predicted,
       ent_text AS predict_text, CASE WHEN is_annotated THEN label ELSE 'others' END AS predict_label,
       CASE WHEN NOT is_annotated THEN 'others' WHEN is_predicted THEN label
            ELSE coalesce(last_label, 'others') END AS annotated_label,
       start_pos AS predict_start, end_pos AS predict_end
FROM judged
