"""CSV I/O for training sets and label catalogues.

Columns are resolved by name from each file's header, and extra columns are ignored. LF and CRLF
files can be mixed. Malformed records keep their raw text and get a reject reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.csv_records import parse_record_fields, signed_field
from sortroom.operators import csv_import
from sortroom.operators.scaling import with_running_total, with_computed
from sortroom.sources.csv_scan import scan_records
from sortroom.sources.schemas import CATALOG_CSV_FIELDS, TRAINING_CSV_FIELDS
from sortroom.sources.tables import TableSourceLike, TableSource, resolve_source

# Escape quotes by doubling them and preserve whitespace so that annotation offsets stay valid.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_training_files(examples: DataFrame, path: str) -> None:
    """Write examples to a new folder of CSV files, each with a header and LF line endings."""
    export_df = examples.withColumnRenamed("example_id", "id").select(
        *TRAINING_CSV_FIELDS
    )
    export_df.write.csv(path, quoteAll=True, lineSep="\n", **_CSV_OPTIONS)


def _read_named_fields(
    spark: SparkSession, path: str, names: Sequence[str], required: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return records with format errors in ``problem``, and fields by name (null if absent)."""
    records = with_computed(
        scan_records(spark, str(path)), fields=parse_record_fields(F.col("csv_text"))
    )
    missing_count = F.array_size(F.array_except(F.lit(list(required)), "header"))
    error = F.when(~missing_count.eqNullSafe(0), "bad_header").when(
        ~F.array_size("fields").eqNullSafe(F.array_size("header")), "bad_record"
    )
    indices = {name: F.array_position("header", name).cast("int") - 1 for name in names}
    fields = {name: F.get("fields", index) for name, index in indices.items()}
    return records.withColumn("problem", error), fields


def read_training_files(spark: SparkSession, path: str) -> DataFrame:
    """Read training examples from a CSV file or folder. Invalid rows get a ``reject_reason``.

    The header must include ``sentence`` and ``use_case_id``. A missing ``id`` is generated from a
    content hash, independent of how files are named or split. Duplicates get distinct ids.
    """
    records, fields = _read_named_fields(
        spark, path, TRAINING_CSV_FIELDS, ["sentence", "use_case_id"]
    )
    error = F.coalesce(
        "problem",
        F.when(csv_import.has_conversion_error(signed_field, fields["id"]), "bad_id"),
    )
    records = records.withColumns(
        {"example_id": signed_field(fields["id"]), "problem": error}
    )
    typed_df = csv_import.cast_training_records(records, fields, signed_field).drop(
        "header"
    )
    content_cols = "sentence", "entities", "use_case_id"
    typed_df = materialize(typed_df.withColumn("content", F.xxhash64(*content_cols)))
    numbered_df = with_running_total(
        typed_df, ["content"], ["file", "record_no"], F.lit(1)
    )
    derived_cols = {
        "example_id": F.coalesce(
            "example_id", F.xxhash64("total_before", *content_cols)
        ),
        "created": F.lit(None).cast("timestamp"),
    }
    return numbered_df.withColumns(derived_cols).drop(
        "content", "total_before", "total"
    )


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue entries from a CSV file or folder. Invalid rows get a ``reject_reason``.

    The header must include ``name`` and ``use_case_id``.
    """
    records, fields = _read_named_fields(
        spark, path, CATALOG_CSV_FIELDS, ["name", "use_case_id"]
    )
    entries = csv_import.cast_catalog_records(records, fields, signed_field).drop(
        "header"
    )
    return entries.withColumn(
        "entity_id", F.coalesce("entity_id", F.xxhash64("file", "record_no"))
    )


@dataclass(frozen=True)
class CsvSource(TableSource):
    """Reads the examples, the catalogue or both from CSV, and delegates the rest to ``others``."""

    training: str | None = None
    catalog: str | None = None
    others: TableSourceLike | None = None

    def has(self, spark: SparkSession, name: str) -> bool:
        """Return whether this source provides the table."""
        csv_path = {
            "training_examples": self.training,
            "entity_catalog": self.catalog,
        }.get(name)
        return bool(
            csv_path or self.others and resolve_source(self.others).has(spark, name)
        )

    def records(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all records of the table. Examples read from CSV have no creation timestamp."""
        if name == "training_examples" and self.training:
            return materialize(read_training_files(spark, self.training))
        if name == "entity_catalog" and self.catalog:
            return read_catalog_files(spark, self.catalog)
        if self.others is None:
            raise ValueError(f"no source was given for the table {name}")
        return resolve_source(self.others).records(spark, name)
