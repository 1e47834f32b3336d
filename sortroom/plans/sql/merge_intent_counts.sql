-- uses: holdout_trial as texts, cleaned_texts
WITH used AS (
    SELECT application_id, use_case_id, count(*) OVER (PARTITION BY use_case_id) AS class_docs,
           coalesce(created >= TIMESTAMPTZ '2024-01-01 00:00:00+00', false) AS is_new,
           unnest(terms) AS term
    FROM cleaned_texts
    WHERE trains
)
SELECT application_id, use_case_id, term, count(*) FILTER (NOT is_new) AS old_n,
       count(*) FILTER (is_new) AS new_n, count(*) AS n, class_docs
FROM used
GROUP BY ALL
