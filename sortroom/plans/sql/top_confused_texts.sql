-- uses: entity_cells
SELECT model_id, row_label, column_label,
       (row_number() OVER (PARTITION BY model_id, row_label, column_label ORDER BY n DESC, ent_text))::INT
           AS text_rank,
       ent_text, n
FROM (
    SELECT model_id, row_label, column_label, ent_text, count(DISTINCT prediction_id) AS n
    FROM entity_cells
    WHERE scope = 'corpus' AND is_kept AND (row_label <> column_label OR row_label = 'others')
    GROUP BY ALL
)
QUALIFY text_rank <= 5
