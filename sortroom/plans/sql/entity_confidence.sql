-- uses: proposed_entities
SELECT prediction_id, ent_text, label, start_pos, end_pos, model_id, count(*)::INT AS hypotheses,
       sum(score) AS confidence, min(beam_rank) = 1 AS in_best
FROM (SELECT DISTINCT * EXCLUDE (ent_pos) FROM proposed_entities)
GROUP BY ALL
