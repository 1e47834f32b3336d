-- uses: intent_rows
SELECT *, CASE WHEN trial = 10 THEN 1 ELSE 0.001::DOUBLE + 0.01::DOUBLE * trial END AS alpha,
       fold <> 3 AS trains
FROM (SELECT *, unnest(range(11)) AS trial FROM intent_rows)
