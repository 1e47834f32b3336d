-- uses: confusion_matrix, label_sets, models
SELECT m.model_id, label, spans AS annotated, max(n) FILTER (row_label = label) AS predicted,
       spans - max(n) FILTER (row_label = label) AS not_recognized,
       list({row_label: row_label, n: n} ORDER BY row_label) FILTER (row_label <> label) AS incorrect
FROM models m
JOIN label_sets USING (use_case_id)
JOIN confusion_matrix c ON c.model_id = m.model_id AND column_label = label
GROUP BY m.model_id, label, spans
