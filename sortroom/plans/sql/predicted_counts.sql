-- uses: kept_entities
SELECT model_id, ent_text, label, start_pos, end_pos, count(*) AS n FROM kept_entities GROUP BY ALL
