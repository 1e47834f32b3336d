-- uses: gold_spans
SELECT use_case_id, label, count(*) AS spans, count(DISTINCT example_id) AS examples
FROM gold_spans
GROUP BY ALL
