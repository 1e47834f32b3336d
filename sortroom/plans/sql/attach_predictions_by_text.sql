-- uses: sound_examples, sound_hypotheses, models
WITH attached AS (
    SELECT m.model_id, e.example_id, threshold, count(p.prediction_id) AS candidates,
           max(p.prediction_id) AS prediction_id
    FROM models m
    JOIN sound_examples e USING (use_case_id)
    LEFT JOIN predicted_docs p ON p.model_id = m.model_id AND p.sentence = e.sentence
    GROUP BY ALL
)
SELECT * EXCLUDE (threshold), CASE WHEN candidates > 0 THEN (
    SELECT count(*)::INT FROM sound_hypotheses
    WHERE prediction_id = a.prediction_id AND score >= threshold
) END AS kept_hypotheses
FROM attached a
