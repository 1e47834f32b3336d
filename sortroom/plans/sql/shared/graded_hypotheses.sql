-- uses: scored_examples, sound_hypotheses, annotated_documents
SELECT model_id, example_id, score, beam_rank,
       list_sort(list_distinct(
           [(z[2].start_pos, z[2].end_pos, z[1].label) FOR z IN list_zip(ents, locs)]))
       = list_sort(list_distinct([(e.start_pos, e.end_pos, e.label) FOR e IN entities])) AS is_right
FROM scored_examples
JOIN sound_hypotheses USING (model_id, example_id, prediction_id)
JOIN annotated_documents USING (example_id)
