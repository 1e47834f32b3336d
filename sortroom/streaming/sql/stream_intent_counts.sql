-- uses: train_intent_classifiers
SELECT * EXCLUDE (weight) FROM train_intent_classifiers WHERE n > 0
