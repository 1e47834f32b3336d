-- uses: sound_examples, models
SELECT model_id, use_case_id, threshold, example_id, max(prediction_id) AS prediction_id
FROM models
JOIN sound_examples USING (use_case_id)
JOIN predicted_docs USING (model_id, example_id)
GROUP BY ALL
