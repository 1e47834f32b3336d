SELECT example_id, nullif(sentence, '') AS sentence, nullif(entities, '') AS entities, use_case_id
FROM training_examples
