-- uses: holdout_trial as texts, class_weights
SELECT use_case_id,
       (row_number() OVER (PARTITION BY use_case_id ORDER BY (n + 1) / (rest_n + 1) DESC, term))::INT
           AS term_rank,
       application_id, term, n, rest_n, weight
FROM class_weights
WHERE n > 0 AND rest_docs > 0
QUALIFY term_rank <= 20
