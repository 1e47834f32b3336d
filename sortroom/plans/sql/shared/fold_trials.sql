-- uses: intent_rows
SELECT *, 1.0::DOUBLE AS alpha, fold <> trial AS trains
FROM (SELECT *, unnest(range(5)) AS trial FROM intent_rows)
