SELECT example_id, application_id, use_case_id, sentence, entities
FROM training_examples JOIN use_cases USING (use_case_id)
WHERE application_id IS NOT NULL
