SELECT example_id, application_id, use_case_id, sentence, created, (example_id % 5 + 5) % 5 AS fold
FROM training_examples JOIN use_cases USING (use_case_id)
WHERE application_id IS NOT NULL AND sentence IS NOT NULL
