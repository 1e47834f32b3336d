-- uses: judged_hypotheses, models
SELECT prediction_id, p.model_id, p.model_id IN (SELECT model_id FROM models) AS known_model,
       count(verdict)::INT AS hypotheses,
       (count(*) FILTER (verdict = 'bad_score'))::INT AS bad_score,
       (count(*) FILTER (verdict = 'bad_lists'))::INT AS bad_lists,
       (count(*) FILTER (verdict = 'null_fields'))::INT AS null_fields,
       (count(*) FILTER (verdict = 'sound'))::INT AS sound
FROM predicted_docs p LEFT JOIN judged_hypotheses USING (prediction_id)
GROUP BY prediction_id, p.model_id
