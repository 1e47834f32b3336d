"""Jobs that validate, flatten and aggregate the predictions of the registered taggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortroom.operators import predictions
from sortroom.plans import inputs
from sortroom.sources.tables import TableSourceLike, read_table
from sortroom.sources.workspace import OutputDir, Workspace


def validate_hypotheses(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Count each prediction's valid and invalid hypotheses, and quarantine the invalid ones.

    An invalid hypothesis is counted under the first check it fails: a score outside [0, 1],
    mismatched entity and offset arrays, or a null in either array.
    """
    stored_predictions = read_table(spark, data, "predicted_docs")
    Workspace(spark, output_dir).quarantine(
        "hypotheses", predictions.rejected_hypotheses(stored_predictions)
    )
    return predictions.count_hypothesis_defects(
        stored_predictions, inputs.models(spark, data)
    )


def kept_entities(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return one row per entity in the hypotheses that meet their model's threshold.

    ``beam_pos`` and ``ent_pos`` are positions in the stored arrays. Predictions from unregistered
    models are dropped.
    """
    stored_predictions = read_table(spark, data, "predicted_docs")
    return predictions.kept_entities(
        stored_predictions, inputs.models(spark, data)
    ).drop("use_case_id")


def predicted_counts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Count how often each model predicts each entity at the same offsets.

    Every valid hypothesis that meets the threshold is counted, including in resent predictions.
    """
    stored_predictions = read_table(spark, data, "predicted_docs")
    return predictions.predicted_counts(
        stored_predictions, inputs.models(spark, data)
    ).drop("use_case_id")


def matched_prediction_counts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Count the pairs of predicted and annotated entities that match on text and label.

    Offsets are not part of the join key, so correct values at unexpected positions also match.
    ``n`` is the prediction count multiplied by the use case's annotation count.
    """
    return predictions.matched_counts(*inputs.load_evaluation(spark, data))


def attach_predictions_by_text(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Join predictions to annotated documents on text, for model output without usable ids.

    Returns, per model and document, the number of predictions with exactly that text, the latest of
    them, and how many of its hypotheses meet the threshold.
    """
    return predictions.attach_by_text(*inputs.load_evaluation(spark, data))


def entity_confidence(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Score each predicted entity by the summed probability of the hypotheses that contain it.

    An entity shared across hypotheses can have high confidence even when the top hypothesis does
    not. All valid hypotheses of all predictions are included, and no threshold is applied.
    """
    return predictions.entity_confidence(read_table(spark, data, "predicted_docs"))
