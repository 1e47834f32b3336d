-- uses: intent_rows, sound_examples
WITH steps AS (
    SELECT *, unnest(models) AS m, unnest(range(len(models)))::INT AS step FROM build_requests
), sized AS (
    SELECT build_id, step, m.model_name, CASE
        WHEN use_case_id IS NULL OR application_id IS NULL THEN 0
        WHEN m.model_name = 'classifier'
            THEN (SELECT count(*) FROM intent_rows WHERE application_id = s.application_id AND fold <> 3)
        WHEN m.model_name IN ('Model1', 'Model2')
            THEN (SELECT count(*) FROM sound_examples WHERE use_case_id = s.use_case_id)
        ELSE 0
    END AS size
    FROM steps s
    WHERE m.enabled
), judged AS (
    SELECT *, CASE WHEN min(size) OVER earlier = 0 THEN 'not_run' WHEN size = 0 THEN 'failed'
                   ELSE 'built' END AS outcome
    FROM sized
    WINDOW earlier AS (
        PARTITION BY build_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT build_id, step, model_name, outcome, CASE WHEN outcome = 'built' THEN size END AS trained_on
FROM judged
