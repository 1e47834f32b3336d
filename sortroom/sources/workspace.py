"""The output folder where jobs store models, result tables and quarantined rows."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from sortroom.folders import Folder, new_shared_folder
from sortroom.sources.versions import AppendTable, SnapshotTable

# A job's output path. None uses a new folder under ``spark.checkpoint.dir``.
OutputDir = str | PathLike | None


class Workspace:
    """Job storage. Jobs with the same ``output_dir`` share models and resume each other's work."""

    def __init__(self, spark: SparkSession, output_dir: OutputDir = None):
        self.spark = spark
        if output_dir is None:
            self.root = new_shared_folder(spark, "output")
        else:
            self.root = Folder(spark, str(output_dir).rstrip("/"))

    def table(self, name: str) -> SnapshotTable:
        """Return the named snapshot table, which each write replaces."""
        return SnapshotTable(self.root / name)

    def log(self, name: str) -> AppendTable:
        """Return the named append-only table."""
        return AppendTable(self.root / name)

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Overwrite an input's quarantine table with rejected rows and their ``reject_reason``."""
        self.table(f"quarantine/{name}").replace(rejected_df)
