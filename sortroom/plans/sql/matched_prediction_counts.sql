-- uses: predicted_counts, gold_spans, models
SELECT model_id, ent_text, label, p.start_pos, p.end_pos, p.n AS predicted_n,
       count(*) AS annotated_n, sum(p.n)::BIGINT AS n
FROM predicted_counts p
JOIN models USING (model_id)
JOIN gold_spans USING (use_case_id, ent_text, label)
GROUP BY ALL
