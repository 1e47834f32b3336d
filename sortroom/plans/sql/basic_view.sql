-- uses: model_metrics, entity_summary, confusion_matrix
WITH summaries AS (
    SELECT model_id, list({label: label, annotated: annotated, predicted: predicted,
                           not_recognized: not_recognized, incorrect: incorrect} ORDER BY label) AS items
    FROM entity_summary
    GROUP BY ALL
), matrices AS (
    SELECT model_id, list({row_label: row_label, column_label: column_label, n: n}
                          ORDER BY row_label, column_label) AS matrix
    FROM confusion_matrix
    GROUP BY ALL
)
SELECT model_id, annotated, correct, total, errors, precision_pct, error_pct, efficiency,
       coalesce(items, []) AS summary, matrix
FROM model_metrics LEFT JOIN summaries USING (model_id) JOIN matrices USING (model_id)
