"""Utilities for replaying stored tables as streams and processing micro-batches exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sortroom.folders import Folder, short_lived_scratch
from sortroom.operators.scaling import sum_by_key
from sortroom.sources.schemas import SCHEMAS
from sortroom.sources.tables import TableSourceLike, is_folder, read_table, table_path
from sortroom.sources.versions import SnapshotTable, Versions
from sortroom.sources.workspace import Workspace

REPLAY_BATCHES = 3


def _prepare_replay_files(
    workspace: Workspace, data: TableSourceLike, table_name: str, batches: int
) -> Folder:
    """Return the table's source folder if it has enough files, otherwise a copy split into more.

    The copy is written only once, so a restarted stream sees the same files.
    """
    landing = Versions(workspace.root / f"landing/{table_name}")
    if not landing.committed():
        if is_folder(data):
            source_folder = Folder(workspace.spark, table_path(data, table_name))
            if len(source_folder.glob("*.parquet")) >= batches:
                return source_folder
        source_df = read_table(workspace.spark, data, table_name)
        with landing.new_version() as folder:
            rows_per_file = math.ceil(source_df.count() / batches)
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                folder.path
            )
    return landing.folder / landing.committed()[0]


def replay_table(
    workspace: Workspace, data: TableSourceLike, table_name: str, batches: int
) -> DataFrame:
    """Read a stored table as a file stream of approximately ``batches`` micro-batches."""
    folder = _prepare_replay_files(workspace, data, table_name, batches)
    files_per_batch = max(1, round(len(folder.glob("*.parquet")) / batches))
    reader = workspace.spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder.path)


def start(
    stream_df: DataFrame,
    workspace: Workspace,
    stream_name: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, token)`` for each micro-batch.

    The query triggers every ``interval`` if given, and otherwise runs until the available input is
    consumed. Each batch is first staged under its idempotency token, so it is computed only once
    for all output tables, a replay sees identical rows, and adaptive query execution plans its
    joins with actual sizes. Its temporary data is deleted after processing.
    """
    stream_folder = workspace.root / f"streams/{stream_name}"
    staged_batches = Versions(stream_folder / "batches")

    def stage_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = f"{stream_name}-{batch_id}"
        if staged_batches.has(token):
            # Force evaluation: stateful operators commit their state only when the batch is read.
            batch_df.write.format("noop").mode("append").save()
        staged_batches.write(batch_df, token)
        with short_lived_scratch():
            process_batch(staged_batches.read_version(token, batch_df.schema), token)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(stage_and_process_batch)
        .option("checkpointLocation", (stream_folder / "checkpoint").path)
        .trigger(**trigger)
        .start()
    )


def add_to_totals(
    table: SnapshotTable, counts: DataFrame, keys: Sequence[str], token: str
) -> None:
    """Add a batch's counts to a table of running totals."""
    table.replace(sum_by_key([table.read(counts.schema), counts], keys), token)
