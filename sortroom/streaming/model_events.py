"""Streaming updates to the model registry and confusion matrices from saves and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortroom.operators import confusion, registry
from sortroom.operators.predictions import rejected_hypotheses
from sortroom.plans import inputs
from sortroom.sources.registry_store import RegistryStore
from sortroom.sources.tables import TableSourceLike, read_table
from sortroom.sources.workspace import OutputDir, Workspace
from sortroom.streaming.batches import (
    REPLAY_BATCHES,
    add_to_totals,
    replay_table,
    start,
)

CELLS_TABLE = "live/confusion_cells"
REJECTED_HYPOTHESES_TABLE = "live/quarantine/hypotheses"
REJECTED_SAVES_TABLE = "live/quarantine/model_saves"


def start_registry_upserts(
    saves: DataFrame,
    data: TableSourceLike,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert save requests into the registry, handling late, out-of-order and duplicate events."""
    stream_name = "registry"
    initial_registry = read_table(workspace.spark, data, "model_registry")
    store = RegistryStore(workspace, initial_registry, stream=stream_name)
    is_valid = F.col("reject_reason").isNull()

    def process_batch(batch_df: DataFrame, token: str) -> None:
        validated_df = registry.validate_saves(batch_df)
        workspace.log(REJECTED_SAVES_TABLE).append(
            validated_df.filter(~is_valid), token
        )
        store.apply(validated_df.filter(is_valid), token)

    return start(
        saves.dropDuplicates(["save_id"]),
        workspace,
        stream_name,
        process_batch,
        interval,
    )


def start_confusion_counts(
    predictions: DataFrame,
    data: TableSourceLike,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``CELLS_TABLE`` using the annotations and models as of stream startup.

    Each prediction contributes to the cells independently, so counts are additive across batches.
    """
    documents, _, models = inputs.load_matrix_evaluation(workspace.spark, data)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        workspace.log(REJECTED_HYPOTHESES_TABLE).append(
            rejected_hypotheses(batch_df), token
        )
        cell_counts = confusion.cell_counts(documents, batch_df, models)
        add_to_totals(
            workspace.table(CELLS_TABLE), cell_counts, confusion.CELL_KEYS, token
        )

    return start(
        predictions.drop("sentence"), workspace, "confusion", process_batch, interval
    )


def stream_registry_upsert(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    batches: int = REPLAY_BATCHES,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Apply the save requests as a stream and return the upserted registry rows.

    Each save increments its model's version once. A late save never overwrites newer metrics.
    """
    workspace = Workspace(spark, output_dir)
    saves = replay_table(workspace, data, "model_saves", batches)
    start_registry_upserts(saves, data, workspace).awaitTermination()
    store = RegistryStore(workspace, read_table(spark, data, "model_registry"))
    registry_df = store.read()
    return (
        registry_df.join(
            registry.resolve_registry_rows(registry_df), "model_id", "semi"
        )
        .join(store.history(), registry.MODEL_KEY)
        .select(
            *registry.MODEL_KEY,
            "inserted",
            "saves",
            "model_version",
            "created",
            "updated",
            F.col("latest.save_id").alias("last_save_id"),
            "threshold",
            "efficiency",
            "model_path",
        )
    )


def stream_confusion_matrix(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    batches: int = REPLAY_BATCHES,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Aggregate a stream of predictions into confusion matrices and return the non-empty cells.

    The cells match ``build_confusion_matrix``, regardless of prediction order or batching.
    """
    workspace = Workspace(spark, output_dir)
    predictions = replay_table(workspace, data, "predicted_docs", batches)
    start_confusion_counts(predictions, data, workspace).awaitTermination()
    return workspace.table(CELLS_TABLE).read()
