-- uses: annotated_documents, scored_examples, sound_hypotheses, prediction_detail, models
WITH verdicts AS (
    SELECT prediction_id, beam_pos,
           list({is_annotated: is_annotated, is_predicted: is_predicted, predict_text: predict_text,
                 predict_label: predict_label, annotated_label: annotated_label,
                 predict_start: predict_start, predict_end: predict_end} ORDER BY ent_pos) AS items
    FROM prediction_detail
    GROUP BY ALL
), kept AS (
    SELECT prediction_id, list({score: printf('%.2f', score)::DOUBLE, entities: coalesce(items, [])}
                               ORDER BY beam_pos) AS hypotheses
    FROM sound_hypotheses
    JOIN models USING (model_id)
    LEFT JOIN verdicts USING (prediction_id, beam_pos)
    WHERE score >= threshold
    GROUP BY ALL
)
SELECT model_id, example_id, sentence, entities, ent_count,
       CASE WHEN prediction_id IS NOT NULL THEN coalesce(hypotheses, []) END AS prediction
FROM models
JOIN annotated_documents USING (use_case_id)
LEFT JOIN scored_examples USING (model_id, example_id)
LEFT JOIN kept USING (prediction_id)
