-- uses: sound_examples, gold_spans, models
WITH aged AS (
    SELECT model_id, example_id, m.updated IS NULL OR coalesce(e.created > m.updated, false) AS is_new
    FROM models m JOIN sound_examples e USING (use_case_id)
), fresh AS (
    SELECT model_id, label FROM aged JOIN gold_spans USING (example_id)
    GROUP BY ALL
    HAVING bool_and(is_new)
), counted AS (
    SELECT model_id, use_case_id, status, count(is_new) AS examples,
           count(*) FILTER (is_new) AS new_examples
    FROM models LEFT JOIN aged USING (model_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (status),
       ARRAY(SELECT label FROM fresh WHERE model_id = c.model_id ORDER BY label) AS new_labels,
       coalesce(status, false) AND new_examples > 0 AS needs_retraining
FROM counted c
