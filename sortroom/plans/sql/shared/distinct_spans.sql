-- uses: gold_spans
SELECT DISTINCT * EXCLUDE (ent_pos) FROM gold_spans
