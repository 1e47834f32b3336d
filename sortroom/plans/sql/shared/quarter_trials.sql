-- uses: intent_rows
WITH dated AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(created)))::DATE AS quarter_start
    FROM intent_rows
    WHERE created IS NOT NULL
)
SELECT *, 1.0::DOUBLE AS alpha, quarter_start < trial AS trains
FROM dated JOIN (SELECT DISTINCT quarter_start AS trial FROM dated) ON quarter_start <= trial
