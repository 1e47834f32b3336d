-- uses: proposed_entities, models
SELECT e.* EXCLUDE (beam_rank)
FROM proposed_entities e JOIN models USING (model_id)
WHERE score >= threshold
