-- Every text that does not train, scored against every class of its classifier.
-- uses: cleaned_texts, class_weights
WITH used AS (
    SELECT example_id, application_id, trial, use_case_id AS actual, unnest(terms || ['']) AS term
    FROM cleaned_texts
    WHERE NOT trains AND sentence IS NOT NULL
), scored AS (
    SELECT u.example_id, u.application_id, u.trial, actual, w.use_case_id,
           any_value(class_docs + rest_docs)::BIGINT AS trained,
           ln(any_value(class_docs / nullif(rest_docs, 0))) + coalesce(fsum(weight), 0) AS log_odds
    FROM used u
    JOIN class_weights w
        ON w.application_id = u.application_id AND w.trial = u.trial AND coalesce(w.term, '') = u.term
    GROUP BY ALL
), tied AS (
    SELECT *, CASE WHEN log_odds IS NULL OR log_odds >= max(log_odds) OVER rivals - 1e-9
                   THEN use_case_id END AS contender
    FROM scored
    WINDOW rivals AS (PARTITION BY example_id, trial)
)
SELECT *, use_case_id = CASE WHEN count(*) OVER rivals = 2 THEN min(contender) OVER rivals
                             ELSE max(contender) OVER rivals END AS is_predicted
FROM tied
WINDOW rivals AS (PARTITION BY example_id, trial)
