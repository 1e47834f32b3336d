-- uses: scored_gold, best_spans
WITH wanted AS (
    SELECT model_id, example_id, label, start_pos, end_pos
    FROM scored_gold g
    WHERE label IN (SELECT entity_name FROM entity_catalog WHERE use_case_id = g.use_case_id)
)
SELECT *, 'tp' AS verdict FROM (FROM wanted INTERSECT FROM best_spans)
UNION ALL
SELECT *, 'fp' FROM (FROM best_spans EXCEPT FROM wanted)
UNION ALL
SELECT *, 'fn' FROM (FROM wanted EXCEPT FROM best_spans)
