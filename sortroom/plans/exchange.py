"""Jobs that import and export training sets and label catalogues as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortroom.folders import materialize
from sortroom.operators import csv_import
from sortroom.plans import inputs
from sortroom.sources import csv_files
from sortroom.sources.tables import TableSourceLike, read_table
from sortroom.sources.versions import Versions
from sortroom.sources.workspace import OutputDir, Workspace


def _store_import(
    parsed: DataFrame, workspace: Workspace, table_name: str
) -> DataFrame:
    parsed = materialize(parsed)
    accepted = inputs.quarantine_rejected(parsed, workspace, table_name)
    workspace.table(f"imported/{table_name}").replace(accepted.drop("csv_text"))
    return parsed.drop("csv_text")


def import_training_csv(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Load the exported training sets into a typed table and quarantine invalid records.

    Returns all non-header records. Rejected records have null values and the reason bad_record or
    bad_use_case. Sentences are preserved verbatim so that annotation offsets remain valid.
    """
    parsed = csv_import.parse_training_records(read_table(spark, data, "training_csv"))
    return _store_import(parsed, Workspace(spark, output_dir), "training_csv")


def import_catalog_csv(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Load the exported label catalogues into a typed table and quarantine invalid records.

    Returns all non-header records, with timezone-aware times parsed as timestamps. Rejected records
    have null values and the reason bad_record, bad_number, bad_status or bad_time.
    """
    parsed = csv_import.parse_catalog_records(read_table(spark, data, "catalog_csv"))
    return _store_import(parsed, Workspace(spark, output_dir), "catalog_csv")


def training_csv_round_trip(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Export all training examples as CSV files, then read them back and return the result.

    The round trip is lossless, except that empty strings become null.
    """
    exports = Versions(Workspace(spark, output_dir).root / "exported/training_csv")
    with exports.new_version() as folder:
        csv_files.write_training_files(
            read_table(spark, data, "training_examples"), folder.path
        )
    return (
        csv_files.CsvSource(folder.path)
        .read(spark, "training_examples")
        .drop("created")
    )
