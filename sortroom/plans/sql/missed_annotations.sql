-- uses: gold_findings
SELECT model_id, example_id, start_pos, end_pos, label, ent_text, best_score
FROM gold_findings
WHERE NOT is_found
