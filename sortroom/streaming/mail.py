"""Streaming mail routing, entity extraction and volume aggregation.

Each stream uses the models saved in the workspace at startup. Redelivered mails are deduplicated
by mail_id using Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortroom.folders import materialize
from sortroom.operators import extraction, routing
from sortroom.operators.builds import PLAIN_TAGGER
from sortroom.operators.scaling import sum_by_key
from sortroom.plans.classifiers import load_or_train_classifiers
from sortroom.plans.taggers import saved_taggers
from sortroom.sources.parted import PartedTable
from sortroom.sources.tables import TableSourceLike
from sortroom.sources.workspace import OutputDir, Workspace
from sortroom.streaming.batches import REPLAY_BATCHES, replay_table, start

ROUTED_TABLE = "live/routed_mails"
ENTITIES_TABLE = "live/mail_entities"
UNTAGGED_TABLE = "live/untagged_mails"
VOLUME_TABLE = "live/routing_volume"
_HOUR_KEY = ("use_case_id", "hour_start", "application_id", "hour")
_VOLUME_SCHEMA = """
    use_case_id bigint, hour_start timestamp, application_id bigint, hour bigint,
    mails bigint, doubtful bigint, late bigint
"""


def start_routing(
    mails: DataFrame,
    data: TableSourceLike,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Route each new mail to a use case and append the result to ``ROUTED_TABLE``."""
    classifiers = load_or_train_classifiers(workspace, data).materialized()

    def process_batch(batch_df: DataFrame, token: str) -> None:
        workspace.log(ROUTED_TABLE).append(
            routing.route(batch_df.drop("sent_at"), classifiers), token
        )

    return start(
        mails.dropDuplicates(["mail_id"]), workspace, "routing", process_batch, interval
    )


def start_extraction(
    mails: DataFrame,
    data: TableSourceLike,
    workspace: Workspace,
    interval: str | None = None,
    model_name: str = PLAIN_TAGGER,
) -> StreamingQuery:
    """Append extracted entities to ``ENTITIES_TABLE`` and untagged mails to ``UNTAGGED_TABLE``."""
    classifiers = load_or_train_classifiers(workspace, data).materialized()
    taggers = saved_taggers(workspace, data, model_name)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        tagged_df, untagged_df = extraction.route_and_extract(
            batch_df, classifiers, taggers
        )
        workspace.log(ENTITIES_TABLE).append(tagged_df.drop("application_id"), token)
        workspace.log(UNTAGGED_TABLE).append(untagged_df, token)

    return start(
        mails.dropDuplicates(["mail_id"]),
        workspace,
        "extraction",
        process_batch,
        interval,
    )


def _count_hourly_volume(routed_df: DataFrame) -> DataFrame:
    hour_start = F.window(F.coalesce("sent_at", "received_at"), "1 hour").start
    is_low_confidence = routing.is_low_confidence(F.col("log_odds"))
    is_late = F.col("received_at") > F.col("sent_at") + F.expr("INTERVAL 1 HOUR")
    return (
        routed_df.filter(F.col("use_case_id").isNotNull())
        .withColumn("hour_start", hour_start)
        .withColumn("hour", F.expr("unix_seconds(hour_start) DIV 3600"))
        .groupBy(*_HOUR_KEY)
        .agg(
            F.count("*").alias("mails"),
            F.count_if(is_low_confidence).alias("doubtful"),
            F.count_if(is_late).alias("late"),
        )
    )


def get_volume_table(workspace: Workspace) -> PartedTable:
    """Return ``VOLUME_TABLE``, partitioned by ``hour`` (hours since the Unix epoch)."""
    return PartedTable(
        workspace.root / VOLUME_TABLE, "hours", "hours/{}", "hour", _VOLUME_SCHEMA
    )


def start_volume_counts(
    mails: DataFrame,
    data: TableSourceLike,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``VOLUME_TABLE`` with routed mail counts per use case and hour sent.

    Each batch rewrites only the hourly partitions it has mails for, regardless of their age.
    """
    classifiers = load_or_train_classifiers(workspace, data).materialized()
    volume_table = get_volume_table(workspace)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        volume_df = materialize(
            _count_hourly_volume(routing.route(batch_df, classifiers))
        )
        volume_table.save(
            sum_by_key(
                [volume_table.load(volume_df.select("hour")), volume_df], _HOUR_KEY
            ),
            token,
        )

    return start(
        mails.dropDuplicates(["mail_id"]), workspace, "volume", process_batch, interval
    )


def stream_route_mails(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    batches: int = REPLAY_BATCHES,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Stream the inbox and route each mail exactly once, even across redeliveries and restarts.

    Returns the same result as ``route_mails``, plus each mail's received timestamp.
    """
    workspace = Workspace(spark, output_dir)
    mails = replay_table(workspace, data, "inbox_mails", batches)
    start_routing(mails, data, workspace).awaitTermination()
    return workspace.log(ROUTED_TABLE).read()


def stream_extract_entities(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    batches: int = REPLAY_BATCHES,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Stream the inbox and extract entities from each mail that is routed to a tagger.

    Returns the same tagged mails as ``route_and_extract_mails``. Untagged mails are written to a
    separate table.
    """
    workspace = Workspace(spark, output_dir)
    mails = replay_table(workspace, data, "inbox_mails", batches)
    start_extraction(mails, data, workspace).awaitTermination()
    return workspace.log(ENTITIES_TABLE).read()


def stream_routing_volume(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    batches: int = REPLAY_BATCHES,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Stream the inbox and count total, low-confidence and late mails per use case and hour.

    A mail is counted in the hour it was sent, regardless of when it arrives. It is ``late`` if
    delivery took over an hour, and ``doubtful`` if its use case has a probability below 0.5.
    """
    workspace = Workspace(spark, output_dir)
    mails = replay_table(workspace, data, "inbox_mails", batches)
    start_volume_counts(mails, data, workspace).awaitTermination()
    return get_volume_table(workspace).load().drop("hour")
