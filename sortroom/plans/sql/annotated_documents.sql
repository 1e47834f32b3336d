-- uses: sound_examples
SELECT example_id, use_case_id, sentence,
       [{ent_text: sentence[s.start_pos::INT + 1:s.end_pos::INT], label: s.label,
         start_pos: s.start_pos::INT, end_pos: s.end_pos::INT} FOR s IN spans] AS entities,
       len(spans)::INT AS ent_count
FROM sound_examples
