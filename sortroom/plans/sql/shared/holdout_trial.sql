-- uses: intent_rows
SELECT *, 0 AS trial, 1.0::DOUBLE AS alpha, fold <> 3 AS trains FROM intent_rows
