SELECT * FROM training_examples
