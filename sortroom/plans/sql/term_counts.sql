-- uses: all_examples as texts, cleaned_texts
SELECT example_id, term, count(*) AS n
FROM (SELECT example_id, unnest(terms) AS term FROM cleaned_texts)
GROUP BY ALL
