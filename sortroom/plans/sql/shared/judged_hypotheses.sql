SELECT prediction_id, model_id, example_id, beam_pos::INT AS beam_pos, b.score, b.ents, b.locs, CASE
    WHEN b.score IS NULL OR isnan(b.score) OR b.score NOT BETWEEN 0 AND 1 THEN 'bad_score'
    WHEN b.ents IS NULL OR b.locs IS NULL OR len(b.ents) <> len(b.locs) THEN 'bad_lists'
    WHEN len([e FOR e IN b.ents IF e.ent_text IS NULL OR e.label IS NULL])
         + len([s FOR s IN b.locs IF s.start_pos IS NULL OR s.end_pos IS NULL]) > 0 THEN 'null_fields'
    ELSE 'sound'
END AS verdict
FROM (SELECT *, unnest(beams) AS b, unnest(range(len(beams))) AS beam_pos FROM predicted_docs)
