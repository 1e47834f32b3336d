"""Evaluate intent classifiers on held-out sentences."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.numbers import f1_percent, percent
from sortroom.functions.times import utc_quarter
from sortroom.operators import intents, splits
from sortroom.operators.routing import Classifiers, classify, is_low_confidence
from sortroom.operators.scaling import sum_by_key, join_summary

# Smoothing values for grid search: ten small alphas plus the default.
SMOOTHING_GRID = (*(0.001 + 0.01 * step for step in range(10)), intents.DEFAULT_ALPHA)
# Candidate log-odds thresholds below which an email goes to manual review instead of being routed.
HANDOVER_THRESHOLDS = (-8.0, -4.0, -2.0, 0.0, 2.0, 4.0, 8.0, 16.0)


def is_correct() -> Column:
    """Return whether the predicted use case matches the actual one."""
    return F.col("choice.use_case_id") == F.col("use_case_id")


def predict(
    rows: DataFrame,
    counts: DataFrame,
    keys: Sequence[str] = intents.APPLICATION_KEY,
    alphas: Sequence[float] | None = None,
) -> DataFrame:
    """Classify labeled rows, dropping those that have no classifier."""
    texts = rows.select("example_id", *keys, "use_case_id", "sentence")
    predictions = classify(texts, Classifiers.from_counts(counts, keys), alphas=alphas)
    return predictions.filter(F.col("trained").isNotNull())


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count each observed (actual, predicted) use case pair and its share of the actual class."""
    pair_counts = predictions.groupBy(
        "application_id",
        F.col("use_case_id").alias("actual_use_case_id"),
        F.col("choice.use_case_id").alias("predicted_use_case_id"),
    ).agg(F.count("*").alias("n"))
    support = F.sum("n").over(
        Window.partitionBy("application_id", "actual_use_case_id")
    )
    return pair_counts.withColumn("share", F.col("n") / support)


def _training_row_counts(counts: DataFrame) -> DataFrame:
    class_sizes = counts.filter(F.col("term") == intents.ROW_COUNT_TERM)
    return class_sizes.select(
        "use_case_id", "application_id", F.col("n").alias("trained")
    )


def classification_report(predictions: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per use case, along with application-level accuracy."""
    keys = ["use_case_id", "application_id"]
    actual_and_predicted = F.posexplode(F.array("use_case_id", "choice.use_case_id"))
    is_actual = F.col("role") == 0
    test_counts = predictions.select(
        "application_id",
        is_correct().alias("hit"),
        actual_and_predicted.alias("role", "use_case_id"),
    ).select(
        *keys,
        is_actual.cast("int").alias("support"),
        (~is_actual).cast("int").alias("predicted"),
        (is_actual & F.col("hit")).cast("int").alias("correct"),
    )
    support = F.col("support")
    predicted = F.col("predicted")
    correct = F.col("correct")
    app_window = Window.partitionBy("application_id")
    return sum_by_key([_training_row_counts(counts), test_counts], keys).withColumns(
        {
            "precision_pct": percent(correct, predicted),
            "recall_pct": percent(correct, support),
            "f1_pct": f1_percent(correct, support, predicted),
            "accuracy_pct": percent(
                F.sum(correct).over(app_window), F.sum(support).over(app_window)
            ),
        }
    )


def handover_curve(
    predictions: DataFrame, thresholds: Sequence[float] = HANDOVER_THRESHOLDS
) -> DataFrame:
    """Compute per-application coverage and accuracy of rows that meet each log-odds threshold."""
    is_routed = ~is_low_confidence(F.col("choice.log_odds"), F.col("min_log_odds"))
    routed = F.col("routed")
    return (
        predictions.withColumn("min_log_odds", F.explode(F.lit(list(thresholds))))
        .groupBy("application_id", "min_log_odds")
        .agg(
            F.count("*").alias("tested"),
            F.count_if(is_routed).alias("routed"),
            F.count_if(is_routed & is_correct()).alias("correct"),
        )
        .withColumn("routed_pct", percent(routed, F.col("tested")))
        .withColumn(
            "accuracy_pct", F.when(routed > 0, percent(F.col("correct"), routed))
        )
    )


def compute_drift(routes: DataFrame, classifiers: Classifiers) -> DataFrame:
    """Compare each use case's share of its application's training rows and routed emails."""
    keys = ["application_id", "use_case_id"]
    classes = classifiers.profiles.select("application_id", F.inline("classes"))
    training_counts = classes.select(*keys, F.col("class_docs").alias("trained"))
    low_confidence = is_low_confidence(F.col("log_odds")).cast("int").alias("doubtful")
    routed_counts = routes.dropna(subset="use_case_id").select(
        *keys, F.lit(1).alias("routed"), low_confidence
    )

    def percent_of_application(column: str) -> Column:
        total = F.sum(column).over(Window.partitionBy("application_id"))
        return F.try_divide(F.col(column) * 100.0, total)

    return (
        sum_by_key([training_counts, routed_counts], keys)
        .withColumns(
            {
                "trained_pct": percent_of_application("trained"),
                "routed_pct": percent_of_application("routed"),
            }
        )
        .withColumn("shift_pct", F.col("routed_pct") - F.col("trained_pct"))
    )


def smoothing_errors(
    rows: DataFrame, counts: DataFrame, alphas: Sequence[float] = SMOOTHING_GRID
) -> DataFrame:
    """Count classification errors on ``rows`` per application and smoothing value.

    ``is_best`` marks the alpha with the fewest errors, breaking ties by grid order.
    """
    error_counts = (
        predict(rows, counts, alphas=alphas)
        .groupBy("application_id", F.col("alpha_index").alias("grid_index"))
        .agg(F.count("*").alias("tested"), F.count_if(~is_correct()).alias("errors"))
    )
    rank_window = Window.partitionBy("application_id").orderBy("errors", "grid_index")
    return error_counts.select(
        "application_id",
        "grid_index",
        F.lit(list(alphas))[F.col("grid_index")].alias("alpha"),
        "tested",
        "errors",
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )


def _accuracy_by_split(
    rows: DataFrame,
    split_column: str,
    is_training_split: Callable[[Column, Column], Column],
) -> DataFrame:
    """Evaluate each split of an application's rows with a classifier fitted on other splits.

    Term counts are computed once per split and then summed to build each classifier.
    ``is_training_split(a, b)`` returns whether split a is in the training set for test split b.
    """
    keys = ["application_id", split_column]
    app_splits = rows.groupBy("application_id").agg(
        F.collect_set(split_column).alias("parts")
    )
    test_splits = F.filter(
        "parts", lambda test_split: is_training_split(F.col(split_column), test_split)
    )
    counts = (
        join_summary(
            intents.fit(rows, keys), app_splits, "application_id", spread_by="term"
        )
        .withColumn(split_column, F.explode(test_splits))
        .groupBy(*keys, "use_case_id", "term", "alpha")
        .agg(F.sum("n").alias("n"))
    )
    return (
        predict(rows, materialize(counts), keys)
        .groupBy(*keys, "trained")
        .agg(F.count("*").alias("tested"), F.count_if(is_correct()).alias("correct"))
        .withColumn("accuracy_pct", percent(F.col("correct"), F.col("tested")))
    )


def cross_validate(rows: DataFrame) -> DataFrame:
    """Compute accuracy per application and fold, training on the other folds."""
    rows_with_fold = rows.withColumn("fold", splits.fold_index())
    return _accuracy_by_split(rows_with_fold, "fold", lambda train, test: train != test)


def backtest(rows: DataFrame) -> DataFrame:
    """Compute accuracy per application and UTC quarter, training on all earlier quarters."""
    dated_rows = rows.filter(F.col("created").isNotNull())
    dated_rows = dated_rows.withColumn("quarter_start", utc_quarter(F.col("created")))
    return _accuracy_by_split(
        dated_rows, "quarter_start", lambda train, test: train < test
    )
