-- uses: scored_examples, distinct_spans
SELECT * FROM scored_examples JOIN distinct_spans USING (use_case_id, example_id)
