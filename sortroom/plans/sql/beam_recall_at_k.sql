-- uses: scored_examples, gold_findings, graded_hypotheses
WITH depths AS (
    SELECT model_id, unnest([1, 2, 4, 8, 16]) AS k, examples
    FROM (SELECT model_id, count(*) AS examples FROM scored_examples GROUP BY ALL)
), counted AS (
    SELECT *, (SELECT count(*) FROM gold_findings WHERE model_id = d.model_id) AS gold_spans,
           (SELECT count(*) FROM gold_findings WHERE model_id = d.model_id AND best_rank <= k) AS found,
           (SELECT count(DISTINCT example_id) FROM graded_hypotheses
            WHERE model_id = d.model_id AND beam_rank <= k AND is_right) AS perfect
    FROM depths d
)
SELECT *, coalesce(100 * found / nullif(counted.gold_spans, 0), 0) AS recall_pct FROM counted
