-- The cells of every sound entity, with matches from the whole corpus and from its own document.
-- uses: proposed_entities, gold_spans, label_sets, models
WITH matched AS (
    SELECT model_id, prediction_id, beam_pos, e.ent_pos, score, threshold, e.ent_text, e.label,
           bool_or(known.spans IS NOT NULL) AS is_annotated,
           list_distinct(list(g.label)) AS anywhere,
           list_distinct(list(CASE WHEN g.example_id = e.example_id THEN g.label END)) AS at_home
    FROM proposed_entities e
    JOIN models m USING (model_id)
    LEFT JOIN label_sets known ON known.use_case_id = m.use_case_id AND known.label = e.label
    LEFT JOIN gold_spans g ON g.use_case_id = m.use_case_id AND g.ent_text = e.ent_text
        AND g.start_pos = e.start_pos AND g.end_pos = e.end_pos
    GROUP BY ALL
), scoped AS (
    SELECT *, 'corpus' AS scope, anywhere AS matches FROM matched
    UNION ALL
    SELECT *, 'document', at_home FROM matched
)
SELECT scope, model_id, prediction_id, ent_text, score, score >= threshold AS is_kept,
       CASE WHEN is_annotated AND len(matches) > 0 THEN label ELSE 'others' END AS row_label,
       unnest(CASE WHEN NOT is_annotated THEN ['others']
                   WHEN len(matches) = 0 OR list_contains(matches, label) THEN [label]
                   ELSE matches END) AS column_label
FROM scoped
