-- uses: distinct_spans, tokens
SELECT example_id, start_pos, end_pos, label, use_case_id, ent_text,
       start_pos NOT IN (SELECT start_pos FROM tokens WHERE example_id = s.example_id) AS bad_start,
       end_pos NOT IN (SELECT end_pos FROM tokens WHERE example_id = s.example_id) AS bad_end,
       (SELECT count(*) > 1 FROM distinct_spans o
        WHERE o.example_id = s.example_id AND o.start_pos < s.end_pos AND s.start_pos < o.end_pos
       ) AS overlapping
FROM distinct_spans s
