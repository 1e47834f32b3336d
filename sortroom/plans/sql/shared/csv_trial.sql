-- uses: import_training_csv
SELECT record_id AS example_id, application_id, use_case_id, sentence,
       0 AS trial, 1.0::DOUBLE AS alpha, (record_id % 5 + 5) % 5 <> 3 AS trains
FROM import_training_csv
WHERE sentence IS NOT NULL AND use_case_id IS NOT NULL
