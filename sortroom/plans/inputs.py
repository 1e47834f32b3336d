"""Input loading and validation shared by several jobs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.times import instant
from sortroom.operators import csv_import, gold, intents, predictions, reports
from sortroom.operators.placement import TEXT_BYTES
from sortroom.operators.scaling import repartition_if_small
from sortroom.sources.schemas import SCHEMAS
from sortroom.sources.tables import (
    TableSourceLike,
    read_table,
    drop_rejected_rows,
    resolve_source,
)
from sortroom.sources.workspace import Workspace

# The source of a training job's examples: training_examples, or the exports in training_csv.
TrainingSource = Literal["tables", "csv"]
# Application or use case ids to filter by; None selects all.
Ids = Collection[int] | None

# Default boundary between the initial and incremental batches in incremental training jobs.
DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


class EvaluationInputs(NamedTuple):
    """Inputs to the evaluation operators, in positional argument order."""

    documents: DataFrame
    predictions: DataFrame
    models: DataFrame


def filter_by_ids(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Return the rows whose ``column`` is in ``ids``, or all rows if ``ids`` is None."""
    return df if ids is None else df.filter(F.col(column).isin(list(ids)))


def is_before_cutoff(cutoff: datetime) -> Column:
    """Return whether an example's creation timestamp is null or before ``cutoff``."""
    return F.col("created").isNull() | (F.col("created") < instant(cutoff))


def quarantine_rejected(
    validated: DataFrame, workspace: Workspace, table_name: str
) -> DataFrame:
    """Quarantine the rows that have a ``reject_reason`` and return the valid rows."""
    workspace.quarantine(
        table_name, validated.filter(F.col("reject_reason").isNotNull())
    )
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def read_validated_table(
    spark: SparkSession, data: TableSourceLike, workspace: Workspace, table_name: str
) -> DataFrame:
    """Read a table, quarantining any malformed records in its files."""
    records = resolve_source(data).records(spark, table_name)
    if "reject_reason" in records.columns:
        workspace.quarantine(
            f"{table_name}_files", records.filter(F.col("reject_reason").isNotNull())
        )
    return drop_rejected_rows(records, table_name)


def read_optional_table(
    spark: SparkSession, data: TableSourceLike, table_name: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist."""
    if not resolve_source(data).has(spark, table_name):
        return spark.createDataFrame([], SCHEMAS[table_name]).limit(0)
    return read_table(spark, data, table_name)


def max_prediction_id(spark: SparkSession, data: TableSourceLike) -> Column:
    """Return a scalar subquery for the highest stored prediction id, or 0 if there is none."""
    stored_predictions = read_optional_table(spark, data, "predicted_docs")
    return stored_predictions.agg(F.zeroifnull(F.max("prediction_id"))).scalar()


def read_stored_examples(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Read the raw training examples."""
    return repartition_if_small(read_table(spark, data, "training_examples"))


def read_stored_predictions(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Read the stored predictions of the registered taggers."""
    return repartition_if_small(read_table(spark, data, "predicted_docs"))


def load_examples(
    spark: SparkSession,
    data: TableSourceLike,
    workspace: Workspace,
    source: TrainingSource,
) -> DataFrame:
    """Load the raw examples from a source. CSV records use their record_id as the example_id."""
    if source == "tables":
        return repartition_if_small(
            read_validated_table(spark, data, workspace, "training_examples")
        )
    if source != "csv":
        raise ValueError(f"the source must be 'tables' or 'csv', not {source!r}")
    records = csv_import.parse_training_records(read_table(spark, data, "training_csv"))
    accepted = quarantine_rejected(materialize(records), workspace, "training_csv")
    return accepted.withColumnRenamed("record_id", "example_id").drop("csv_text")


def documents(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the valid training examples as annotated documents, re-parsed on each use."""
    return gold.to_annotated_documents(read_stored_examples(spark, data))


def validate_and_quarantine(raw_examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Quarantine invalid examples and return the valid ones as annotated documents, parsed once."""
    validated = materialize(
        gold.validate_examples(raw_examples).withColumn(
            TEXT_BYTES, F.octet_length("sentence")
        )
    )
    workspace.quarantine(
        "training_examples", gold.rejected_examples(validated).drop(TEXT_BYTES)
    )
    return gold.accepted_documents(validated)


def load_validated_documents(
    spark: SparkSession,
    data: TableSourceLike,
    workspace: Workspace,
    source: TrainingSource = "tables",
    use_case_ids: Ids = None,
) -> DataFrame:
    """Load a source's examples as annotated documents via ``validate_and_quarantine``."""
    examples = filter_by_ids(
        load_examples(spark, data, workspace, source), "use_case_id", use_case_ids
    )
    return validate_and_quarantine(examples, workspace)


def intent_rows(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the examples that have a sentence and an application, before the holdout split."""
    use_cases = read_table(spark, data, "use_cases")
    return intents.filter_valid_rows(
        intents.with_application(read_stored_examples(spark, data), use_cases)
    )


def models(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the registered models with their effective thresholds."""
    return predictions.registered_models(read_table(spark, data, "model_registry"))


def load_evaluation(spark: SparkSession, data: TableSourceLike) -> EvaluationInputs:
    """Load inputs for an evaluation that reads the annotations once."""
    return EvaluationInputs(
        documents(spark, data),
        read_stored_predictions(spark, data),
        models(spark, data),
    )


def load_matrix_evaluation(
    spark: SparkSession, data: TableSourceLike
) -> EvaluationInputs:
    """Load evaluation inputs, dropping the sentences and materializing annotations for reuse."""
    eval_inputs = load_evaluation(spark, data)
    return eval_inputs._replace(
        documents=materialize(eval_inputs.documents.drop("sentence", "created"))
    )


def load_validated_evaluation(
    spark: SparkSession,
    data: TableSourceLike,
    workspace: Workspace,
    threshold: float | None = None,
) -> EvaluationInputs:
    """Load evaluation inputs, quarantining invalid examples and hypotheses.

    Predictions are read once, and only valid hypotheses that meet the threshold are returned.
    ``threshold`` overrides the model thresholds.
    """
    eval_models = reports.at_threshold(models(spark, data), threshold)
    split_predictions = materialize(
        predictions.split_hypotheses(read_stored_predictions(spark, data), eval_models)
    )
    workspace.quarantine(
        "hypotheses",
        split_predictions.select("prediction_id", "model_id", F.inline("rejected")),
    )
    return EvaluationInputs(
        load_validated_documents(spark, data, workspace),
        split_predictions.drop("rejected"),
        eval_models,
    )
