-- uses: judged_examples
SELECT example_id, use_case_id, reject_reason,
       CASE WHEN reject_reason IS NULL THEN len(spans)::INT END AS span_count
FROM judged_examples
