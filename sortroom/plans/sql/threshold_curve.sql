-- uses: entity_cells, model_metrics
WITH steps AS (
    SELECT model_id, unnest(range(21))::INT AS step, annotated FROM model_metrics
), entries AS (
    SELECT model_id, prediction_id, ent_text, row_label, column_label, max(score) AS score
    FROM entity_cells
    WHERE scope = 'corpus'
    GROUP BY ALL
), counted AS (
    SELECT s.model_id, step, step / 20 AS threshold, annotated,
           count(*) FILTER (row_label = column_label AND row_label <> 'others') AS correct,
           count(row_label) AS total
    FROM steps s LEFT JOIN entries e ON e.model_id = s.model_id AND score >= step / 20
    GROUP BY ALL
)
SELECT *, coalesce(100 * correct / nullif(annotated, 0), 0) AS precision_pct,
       coalesce(100 * (total - correct) / nullif(total, 0), 0) AS error_pct,
       coalesce(200 * correct / nullif(annotated + total, 0), 0) AS efficiency
FROM counted
