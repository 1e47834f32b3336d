SELECT * FROM training_csv
