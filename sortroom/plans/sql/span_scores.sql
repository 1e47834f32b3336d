-- uses: span_verdicts, models
WITH counted AS (
    SELECT model_id, is_total, label, count(*) FILTER (verdict = 'tp') AS tp,
           count(*) FILTER (verdict = 'fp') AS fp, count(*) FILTER (verdict = 'fn') AS fn
    FROM (
        SELECT model_id, false AS is_total, label, verdict FROM span_verdicts
        UNION ALL
        SELECT model_id, true, 'ALL', verdict FROM models LEFT JOIN span_verdicts USING (model_id)
    )
    GROUP BY ALL
)
SELECT *, coalesce(100 * tp / nullif(tp + fp, 0), 0) AS precision_pct,
       coalesce(100 * tp / nullif(tp + fn, 0), 0) AS recall_pct,
       coalesce(200 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_pct
FROM counted
