-- uses: tokens, flagged_spans
SELECT t.example_id, t.token_pos, t.token, t.start_pos, t.end_pos, min(CASE
    WHEN s.label IS NULL THEN 'O'
    WHEN bad_start OR bad_end OR overlapping THEN '-'
    WHEN s.start_pos = t.start_pos AND s.end_pos = t.end_pos THEN 'U-' || s.label
    WHEN s.start_pos = t.start_pos THEN 'B-' || s.label
    WHEN s.end_pos = t.end_pos THEN 'L-' || s.label
    ELSE 'I-' || s.label
END) AS tag
FROM tokens t
LEFT JOIN flagged_spans s
    ON s.example_id = t.example_id AND s.start_pos < t.end_pos AND t.start_pos < s.end_pos
GROUP BY ALL
