"""Streaming validation of training examples and incremental classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortroom.operators import gold, intents, splits
from sortroom.sources.models import ClassifierStore
from sortroom.sources.tables import TableSourceLike, read_table
from sortroom.sources.workspace import OutputDir, Workspace
from sortroom.streaming.batches import REPLAY_BATCHES, replay_table, start

VALID_TABLE = "live/sound_examples"
REJECTED_TABLE = "live/quarantine/training_examples"
INTAKE_COUNTS_TABLE = "live/intake_tally"


def _intake_count_rows(validated_df: DataFrame) -> DataFrame:
    span_count = F.when(F.col("reject_reason").isNull(), F.size("spans")).otherwise(0)
    return validated_df.select(
        "use_case_id",
        F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"),
        F.lit(1).cast("long").alias("examples"),
        span_count.cast("long").alias("spans"),
        F.col("created").alias("last_created"),
    )


def start_intake(
    examples: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Append examples to ``VALID_TABLE`` or ``REJECTED_TABLE`` and update ``INTAKE_COUNTS_TABLE``."""
    counts_table = workspace.table(INTAKE_COUNTS_TABLE)

    def process_batch(validated_df: DataFrame, token: str) -> None:
        workspace.log(VALID_TABLE).append(gold.accepted_documents(validated_df), token)
        workspace.log(REJECTED_TABLE).append(
            gold.rejected_examples(validated_df), token
        )
        batch_counts = _intake_count_rows(validated_df)
        totals = (
            counts_table.read(batch_counts.schema)
            .unionByName(batch_counts)
            .groupBy("use_case_id", "outcome")
            .agg(
                F.sum("examples").alias("examples"),
                F.sum("spans").alias("spans"),
                F.max("last_created").alias("last_created"),
            )
        )
        counts_table.replace(totals, token)

    return start(
        gold.validate_examples(examples), workspace, "intake", process_batch, interval
    )


def start_intent_training(
    examples: DataFrame,
    data: TableSourceLike,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch of examples into the saved classifiers of the affected applications.

    Examples already counted by those classifiers, in this stream or another job, are skipped.
    """
    use_cases = read_table(workspace.spark, data, "use_cases")
    stream_name = "intent-training"
    store = ClassifierStore(workspace, stream=stream_name)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        valid_df = intents.filter_valid_rows(
            intents.with_application(batch_df, use_cases)
        )
        train_df, _ = splits.holdout_split(valid_df)
        store.merge(train_df, token)

    deduplicated_df = examples.drop("entities").dropDuplicates(["example_id"])
    return start(deduplicated_df, workspace, stream_name, process_batch, interval)


def stream_annotation_intake(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    batches: int = REPLAY_BATCHES,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Validate the examples as a stream and count the outcomes per use case.

    Valid examples are stored with their spans and invalid ones are quarantined. The outcome is
    either 'accepted' or the rejection reason.
    """
    workspace = Workspace(spark, output_dir)
    examples = replay_table(workspace, data, "training_examples", batches)
    start_intake(examples, workspace).awaitTermination()
    return workspace.table(INTAKE_COUNTS_TABLE).read()


def stream_intent_counts(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    batches: int = REPLAY_BATCHES,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Train the intent classifiers on a stream of examples and return their counts.

    The counts match a single batch fit, regardless of how the examples are ordered or batched.
    """
    workspace = Workspace(spark, output_dir)
    examples = replay_table(workspace, data, "training_examples", batches)
    start_intent_training(examples, data, workspace).awaitTermination()
    return intents.with_class_sizes(ClassifierStore(workspace).load())
