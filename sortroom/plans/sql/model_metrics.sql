-- uses: confusion_matrix, gold_spans, models
WITH totals AS (
    SELECT model_id,
           sum(CASE WHEN row_label = column_label AND row_label <> 'others' THEN n ELSE 0 END)::BIGINT
               AS correct,
           sum(n)::BIGINT AS total
    FROM confusion_matrix
    GROUP BY ALL
), sized AS (
    SELECT model_id, use_case_id, threshold,
           (SELECT count(*) FROM gold_spans WHERE use_case_id = m.use_case_id) AS annotated,
           correct, total
    FROM models m JOIN totals USING (model_id)
)
SELECT *, total - correct AS errors,
       coalesce(100 * correct / nullif(annotated, 0), 0) AS precision_pct,
       coalesce(100 * errors / nullif(total, 0), 0) AS error_pct,
       coalesce(100 * correct / nullif(total, 0), 0) AS correct_share_pct,
       CASE WHEN correct = 0 THEN 0 ELSE 2 / (1 / precision_pct + 1 / correct_share_pct) END
           AS efficiency
FROM sized
