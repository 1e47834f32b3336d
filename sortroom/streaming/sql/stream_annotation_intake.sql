-- uses: judged_examples
SELECT use_case_id, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS examples,
       sum(CASE WHEN reject_reason IS NULL THEN len(spans) ELSE 0 END)::BIGINT AS spans,
       max(created) AS last_created
FROM judged_examples
GROUP BY ALL
