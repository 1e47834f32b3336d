-- uses: sound_hypotheses
SELECT prediction_id, beam_pos, ent_pos::INT AS ent_pos, model_id, example_id, score,
       e.ent_text, e.label, s.start_pos, s.end_pos, beam_rank
FROM (
    SELECT *, unnest(ents) AS e, unnest(locs) AS s, unnest(range(len(ents))) AS ent_pos
    FROM sound_hypotheses
)
