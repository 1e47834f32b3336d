-- uses: scored_examples, proposed_entities
SELECT DISTINCT model_id, example_id, label, start_pos, end_pos
FROM scored_examples JOIN proposed_entities USING (model_id, example_id, prediction_id)
WHERE beam_rank = 1
