-- uses: gold_findings, models
WITH pairs AS (
    SELECT use_case_id, min(model_id) FILTER (model_name = 'Model1') AS first_model_id,
           min(model_id) FILTER (model_name = 'Model2') AS second_model_id
    FROM models
    GROUP BY ALL
)
SELECT pairs.use_case_id, label, first_model_id, second_model_id,
       count(*) FILTER (a.is_found AND b.is_found) AS found_by_both,
       count(*) FILTER (a.is_found AND NOT b.is_found) AS only_first,
       count(*) FILTER (NOT a.is_found AND b.is_found) AS only_second,
       count(*) FILTER (NOT a.is_found AND NOT b.is_found) AS found_by_neither
FROM gold_findings a
JOIN gold_findings b USING (example_id, start_pos, end_pos, label)
JOIN pairs ON a.model_id = first_model_id AND b.model_id = second_model_id
GROUP BY ALL
