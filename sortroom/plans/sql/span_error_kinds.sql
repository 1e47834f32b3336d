-- uses: scored_gold, best_spans
WITH touching AS (
    SELECT p, g, CASE
        WHEN (p.start_pos, p.end_pos, p.label) = (g.start_pos, g.end_pos, g.label) THEN 1
        WHEN (p.start_pos, p.end_pos) = (g.start_pos, g.end_pos) THEN 2
        WHEN p.label = g.label THEN 3 ELSE 4 END AS closeness
    FROM best_spans p JOIN scored_gold g ON g.model_id = p.model_id AND g.example_id = p.example_id
    WHERE greatest(p.start_pos, g.start_pos) < least(p.end_pos, g.end_pos)
), closest AS (
    SELECT p, min(closeness) AS closeness FROM touching GROUP BY p
), kinds AS (
    SELECT model_id, label,
           ['exact', 'wrong_label', 'wrong_boundary', 'wrong_both', 'spurious'][coalesce(closeness, 5)]
               AS kind
    FROM best_spans proposed LEFT JOIN closest ON p = proposed
    UNION ALL
    SELECT model_id, label, 'missed' FROM scored_gold wanted ANTI JOIN touching ON g = wanted
)
SELECT *, count(*) AS n FROM kinds GROUP BY ALL
