-- uses: threshold_curve, model_metrics
WITH candidates AS (
    SELECT * FROM threshold_curve
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY efficiency DESC, step) = 1
), compared AS (
    SELECT m, c, c.correct * (m.annotated + m.total) > m.correct * (c.annotated + c.total) AS changed
    FROM model_metrics m JOIN candidates c ON c.model_id = m.model_id
)
SELECT m.model_id, m.threshold AS old_threshold, m.efficiency AS old_efficiency,
       CASE WHEN changed THEN c.threshold ELSE m.threshold END AS new_threshold,
       CASE WHEN changed THEN c.efficiency ELSE m.efficiency END AS new_efficiency, changed
FROM compared
