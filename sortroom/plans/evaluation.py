"""Jobs that evaluate each registered tagger by its confusion matrix at its own threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortroom.folders import materialize
from sortroom.operators import confusion, reports
from sortroom.operators.confusion import Scope
from sortroom.operators.scaling import sum_by_key
from sortroom.plans import inputs
from sortroom.sources.tables import TableSourceLike
from sortroom.sources.workspace import OutputDir, Workspace


def confusion_matrix(
    spark: SparkSession, data: TableSourceLike, *, scope: Scope = "corpus"
) -> DataFrame:
    """Compute each model's label confusion matrix, including zero counts.

    Returns every cell of a square matrix over the use case's annotated labels and 'others'; see
    ``operators.confusion`` for the rules. With scope 'corpus', an entity may match an annotation in
    any of the use case's documents.
    """
    return confusion.build_confusion_matrix(
        *inputs.load_matrix_evaluation(spark, data), scope
    )


def confusion_matrix_wide(
    spark: SparkSession, data: TableSourceLike, *, scope: Scope = "corpus"
) -> DataFrame:
    """Return each model's confusion matrix in wide format, for a heat map.

    Each row has parallel arrays of column labels and counts, with 'others' last.
    """
    return confusion.to_wide_matrix(confusion_matrix(spark, data, scope=scope))


def confusion_matrix_by_document(
    spark: SparkSession, data: TableSourceLike
) -> DataFrame:
    """Compute document-scoped confusion counts alongside the corpus-scoped counts.

    The difference between ``n`` and ``corpus_n`` shows how much a model benefits from matching
    annotations in other documents.
    """
    eval_inputs = inputs.load_matrix_evaluation(spark, data)
    document_counts = confusion.cell_counts(*eval_inputs, "document")
    corpus_counts = confusion.cell_counts(*eval_inputs, "corpus").withColumnRenamed(
        "n", "corpus_n"
    )
    cells = sum_by_key([document_counts, corpus_counts], confusion.CELL_KEYS)
    return confusion.densify_matrix(
        cells, eval_inputs.documents, eval_inputs.models
    ).drop("annotated")


def top_confused_texts(
    spark: SparkSession, data: TableSourceLike, *, limit: int = 5
) -> DataFrame:
    """Return the most frequent entity texts in each error cell.

    Texts are ranked by the number of predictions that put them in the cell, with ties broken by
    text.
    """
    entries = confusion.cell_entries(*inputs.load_matrix_evaluation(spark, data))
    return confusion.top_confused_texts(entries, limit)


def model_metrics(
    spark: SparkSession, data: TableSourceLike, *, scope: Scope = "corpus"
) -> DataFrame:
    """Compute each model's summary metrics.

    ``correct`` sums the confusion matrix diagonal excluding 'others', and ``total`` sums all cells.
    ``precision_pct`` is correct / annotated, ``error_pct`` is errors / total, and ``efficiency`` is
    F1. Resent predictions are not deduplicated, so a percentage can exceed 100.
    """
    return confusion.model_metrics(
        *inputs.load_matrix_evaluation(spark, data), scope
    ).select(
        "model_id",
        "use_case_id",
        "threshold",
        "annotated",
        "correct",
        "total",
        "errors",
        "precision_pct",
        "error_pct",
        "correct_share_pct",
        "efficiency",
    )


def entity_summary(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Summarise recognised annotations and errors per model and label.

    ``predicted`` is the label's diagonal cell, and ``incorrect`` lists the rest of its column.
    """
    return reports.entity_summary(*inputs.load_matrix_evaluation(spark, data))


def evaluation_json(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Serialise each model's matrix and label summary to the JSON strings stored in the registry.

    The matrix is an object of rows, each an object of counts. The summary is an array with one
    object per label.
    """
    metrics = reports.registry_figures(
        reports.basic_view(*inputs.load_matrix_evaluation(spark, data))
    )
    return metrics.select("model_id", "label_count", "model_matrix", "model_summary")


def prediction_detail(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Check every entity that meets its model's threshold against the annotations.

    ``is_annotated`` means its label is in use, and ``is_predicted`` means it matches an annotation.
    ``annotated_label`` is the gold label for the same text and offsets, or 'others'.
    """
    return reports.prediction_detail(*inputs.load_matrix_evaluation(spark, data))


def basic_view(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    threshold: float | None = None,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Report each model's summary metrics, label summary and confusion matrix in one row.

    ``threshold`` overrides the model thresholds. Invalid examples and hypotheses are quarantined.
    """
    eval_inputs = inputs.load_validated_evaluation(
        spark, data, Workspace(spark, output_dir), threshold
    )
    return reports.basic_view(*eval_inputs)


def advanced_view(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    threshold: float | None = None,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Report each document's annotations alongside each model's predictions and match results.

    The corresponding matrices are written to the ``confusion_matrix`` table. ``threshold``
    overrides the model thresholds. Invalid examples and hypotheses are quarantined.
    """
    workspace = Workspace(spark, output_dir)
    eval_inputs = inputs.load_validated_evaluation(spark, data, workspace, threshold)
    gold_spans = materialize(confusion.get_spans_in_label_order(eval_inputs.documents))
    cells = confusion.cell_counts(*eval_inputs, places=gold_spans)
    matrix = confusion.densify_matrix(cells, eval_inputs.documents, eval_inputs.models)
    workspace.table("confusion_matrix").replace(
        matrix.select(*confusion.CELL_KEYS, "n")
    )
    return reports.advanced_view(*eval_inputs, gold_spans)


def compare_view(
    spark: SparkSession, data: TableSourceLike, *, model_ids: inputs.Ids = None
) -> DataFrame:
    """Compare each use case's models side by side, optionally filtered to ``model_ids``.

    Returns one row per use case with parallel arrays ordered by model_id. Metrics are computed as
    in ``model_metrics`` rather than read from the registry.
    """
    documents, predictions, models = inputs.load_matrix_evaluation(spark, data)
    filtered_dfs = (
        inputs.filter_by_ids(df, "model_id", model_ids) for df in (predictions, models)
    )
    return reports.compare_view(documents, *filtered_dfs)
