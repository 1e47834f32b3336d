SELECT use_case_id, application_id, list_sort(list_distinct(list(entity_name))) AS labels,
       count(entity_id) AS entries
FROM use_cases LEFT JOIN entity_catalog USING (use_case_id)
GROUP BY ALL
