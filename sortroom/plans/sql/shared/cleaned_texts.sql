-- The rows that are passed as texts, with their cleaned sentence and its terms. DuckDB lowers letter
-- by letter, so the dotted capital I and the final sigma are dealt with first.
WITH lowered AS (
    SELECT *, lower(regexp_replace(replace(sentence, 'İ', 'i' || chr(775)),
                                   '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS small
    FROM texts
)
SELECT * EXCLUDE (small),
       regexp_replace(
           regexp_replace(regexp_replace(small, '[\r\n''"]', '', 'g'), '[0-9]', 'digit', 'g'),
           '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS cleaned,
       regexp_extract_all(cleaned, '[\p{L}\p{N}_]{2,}') AS terms
FROM lowered
