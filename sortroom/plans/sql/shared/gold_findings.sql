-- uses: scored_gold, proposed_entities
SELECT g.*, max(score) AS best_score, min(beam_rank) AS best_rank,
       coalesce(bool_or(score >= threshold), false) AS is_found
FROM scored_gold g LEFT JOIN proposed_entities USING (prediction_id, start_pos, end_pos, label)
GROUP BY ALL
