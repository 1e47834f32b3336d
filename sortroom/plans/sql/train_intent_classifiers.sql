-- uses: holdout_trial as texts, class_weights
SELECT application_id, use_case_id, coalesce(term, '') AS term, coalesce(w.n, 0) AS n,
       class_docs, class_terms, weight
FROM class_weights w
WHERE w.n > 0 OR (w.term IS NULL AND class_terms = 0)
