-- One classifier per application and trial, fitted on the texts marked trains: the weight of every
-- term of the vocabulary in every class, and a row with a null term for the class itself.
-- uses: cleaned_texts
WITH used AS (
    SELECT application_id, trial, use_case_id, unnest(terms) AS term FROM cleaned_texts WHERE trains
), counts AS (
    SELECT *, count(*) AS n FROM used GROUP BY ALL
), vocabulary AS (
    SELECT application_id, trial, term, count(*) AS term_n,
           count(*) OVER (PARTITION BY application_id, trial) AS v
    FROM used
    GROUP BY application_id, trial, term
), classes AS (
    SELECT application_id, trial, use_case_id, any_value(alpha) AS alpha,
           count(*) AS class_docs, sum(len(terms))::BIGINT AS class_terms,
           sum(count(*)) OVER peers - count(*) AS rest_docs,
           sum(sum(len(terms))) OVER peers - sum(len(terms)) AS rest_terms
    FROM cleaned_texts
    WHERE trains
    GROUP BY application_id, trial, use_case_id
    WINDOW peers AS (PARTITION BY application_id, trial)
)
SELECT classes.*, term, coalesce(counts.n, 0) AS n, term_n - coalesce(counts.n, 0) AS rest_n,
       ln((coalesce(counts.n, 0) + alpha) / (class_terms + alpha * v))
       - ln((rest_n + alpha) / (rest_terms + alpha * v)) AS weight
FROM classes
JOIN vocabulary USING (application_id, trial)
LEFT JOIN counts USING (application_id, trial, use_case_id, term)
UNION ALL BY NAME
SELECT * FROM classes
