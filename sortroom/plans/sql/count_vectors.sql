-- uses: holdout_trial as texts, cleaned_texts
WITH used AS (
    SELECT example_id, application_id, trains, unnest(terms) AS term FROM cleaned_texts
), vocabulary AS (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY term) - 1 AS place
    FROM (SELECT DISTINCT application_id, term FROM used WHERE trains)
), vectors AS (
    SELECT example_id, list(place ORDER BY place) AS indices, list(n ORDER BY place) AS counts
    FROM (
        SELECT example_id, place, count(*) AS n
        FROM used JOIN vocabulary USING (application_id, term)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT example_id, application_id, NOT trains AS held_out,
       (SELECT count(*) FROM vocabulary WHERE application_id = t.application_id) AS vocabulary_size,
       coalesce(indices, []) AS indices, coalesce(counts, []) AS counts
FROM texts t LEFT JOIN vectors USING (example_id)
