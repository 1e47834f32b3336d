"""Jobs that monitor all models and applications with exact metrics or cheap approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.numbers import f1_percent, percent
from sortroom.operators import estimates, intent_quality, intents, selection, splits
from sortroom.operators.scaling import sum_by_key
from sortroom.plans import inputs
from sortroom.sources.tables import TableSourceLike, read_table


def threshold_curve(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute each model's metrics at thresholds from 0 to 1.

    Returns the metrics of ``model_metrics`` at 21 thresholds spaced 0.05 apart, in a single pass
    over the predictions.
    """
    return selection.threshold_curve(*inputs.load_matrix_evaluation(spark, data))


def champion_models(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Select the active model to serve for each use case, and report the runner-up.

    Models are ranked by efficiency (F1) on the current annotations. Ties go to the lower id.
    """
    champions = selection.select_champions(*inputs.load_matrix_evaluation(spark, data))
    return champions.drop("annotated", "correct", "total")


def stale_models(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find the models that need retraining because of new examples or labels.

    Returns, per model, the examples created after its last save and the labels that occur only in
    those examples. Only active models are flagged for retraining.
    """
    documents = materialize(inputs.documents(spark, data).drop("sentence"))
    return selection.stale_models(documents, inputs.models(spark, data))


def application_scorecard(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Summarise routing accuracy and champion tagger metrics in one row per application.

    Tagging metrics are micro-averaged over the application's ``champion_models``, and routing is
    evaluated on its held-out sentences.
    """
    use_cases = read_table(spark, data, "use_cases").dropna(subset="application_id")
    champions = selection.select_champions(*inputs.load_matrix_evaluation(spark, data))
    tagging_counts = use_cases.join(champions, "use_case_id", "left").select(
        "application_id",
        F.lit(1).alias("use_case_count"),
        F.col("model_id").isNotNull().cast("int").alias("served"),
        "annotated",
        "correct",
        "total",
    )
    training, held_out = splits.holdout_split(inputs.intent_rows(spark, data))
    routing_counts = intent_quality.predict(
        held_out, materialize(intents.fit(training))
    ).select(
        "application_id",
        F.lit(1).alias("intent_tested"),
        intent_quality.is_correct().cast("int").alias("intent_correct"),
    )
    test_count = F.col("intent_tested")
    return sum_by_key([tagging_counts, routing_counts], ["application_id"]).select(
        *tagging_counts.columns,
        f1_percent(F.col("correct"), F.col("annotated"), F.col("total")).alias(
            "efficiency"
        ),
        "intent_tested",
        "intent_correct",
        F.when(test_count > 0, percent(F.col("intent_correct"), test_count)).alias(
            "intent_accuracy_pct"
        ),
    )


def approx_model_metrics(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Estimate every model's totals and efficiency (F1) to within about one percent.

    Uses sketches to approximate the distinct counts that ``model_metrics`` computes exactly.
    """
    return estimates.estimate_model_metrics(*inputs.load_matrix_evaluation(spark, data))


def approx_score_quantiles(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Summarise each model's top-hypothesis scores to help tune its threshold.

    Returns the approximate 10th, 50th and 90th percentiles of the top scores, and the exact count
    below the threshold.
    """
    stored_predictions = read_table(spark, data, "predicted_docs")
    return estimates.estimate_score_quantiles(
        stored_predictions, inputs.models(spark, data)
    )


def approx_frequent_entity_texts(
    spark: SparkSession, data: TableSourceLike, *, share: float = 0.01
) -> DataFrame:
    """Find the texts that account for at least ``share`` of a label's extracted entities.

    Entities that meet their model's threshold are pooled across all models. Counts are approximate,
    and no text below half that share is reported.
    """
    stored_predictions = read_table(spark, data, "predicted_docs")
    return estimates.estimate_frequent_texts(
        stored_predictions, inputs.models(spark, data), share
    )


def approx_vocabulary_sizes(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Estimate each application's vocabulary and classifier size before training.

    Training row and term occurrence counts are exact. Distinct counts of terms and of (use case,
    term) pairs are accurate to about one percent.
    """
    training, _ = splits.holdout_split(inputs.intent_rows(spark, data))
    return estimates.estimate_vocabulary_sizes(training)
