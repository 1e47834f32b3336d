-- uses: sound_examples
WITH pieces AS (
    SELECT example_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(sentence, '[\p{L}\p{N}\p{M}_]+|.', 0, 's') AS parts
        FROM sound_examples
    )
), located AS (
    SELECT *, (sum(length(token)) OVER (PARTITION BY example_id ORDER BY place))::INT AS end_pos
    FROM pieces
)
SELECT example_id, (row_number() OVER (PARTITION BY example_id ORDER BY place) - 1)::INT AS token_pos,
       token, (end_pos - length(token))::INT AS start_pos, end_pos
FROM located
WHERE NOT regexp_matches(token, '[\t-\r\x85\p{Z}]')
