"""Parse CSV exports, stored as one record per row in ``csv_text``, into typed columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.functions.csv_records import (
    flag_field,
    integer_field,
    parse_record_fields,
    time_field,
)
from sortroom.operators.scaling import with_computed
from sortroom.sources.schemas import CATALOG_CSV_FIELDS, TRAINING_CSV_FIELDS

Converter = Callable[[Column], Column]


def _split_records(
    records: DataFrame, header: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Split records into fields, drop header rows and flag malformed records in ``problem``.

    Returns the data rows and a mapping from field name to column.
    """
    parsed = with_computed(
        records, fields=parse_record_fields(F.col("csv_text"), len(header))
    )
    data_rows = parsed.filter(~F.col("fields").eqNullSafe(F.lit(list(header))))
    parse_error = F.when(F.col("fields").isNull(), "bad_record")
    fields = {name: F.get("fields", i) for i, name in enumerate(header)}
    return data_rows.withColumn("problem", parse_error), fields


def has_conversion_error(converter: Converter, *fields: Column) -> Column:
    """Return whether any non-null field fails conversion."""
    return reduce(
        or_, (field.isNotNull() & converter(field).isNull() for field in fields)
    )


def _select_typed_columns(
    records: DataFrame, typed_columns: Mapping[str, Column], reject_reason: Column
) -> DataFrame:
    is_valid = F.col("reject_reason").isNull()
    return records.withColumn(
        "reject_reason", F.coalesce("problem", reject_reason)
    ).select(
        *records.drop("fields", "problem").columns,
        *(
            F.when(is_valid, column).alias(name)
            for name, column in typed_columns.items()
        ),
        "reject_reason",
    )


def cast_training_records(
    records: DataFrame,
    fields: Mapping[str, Column],
    to_integer: Converter = integer_field,
) -> DataFrame:
    """Replace ``fields`` and ``problem`` with typed training columns and ``reject_reason``."""
    typed_columns = {
        "sentence": fields["sentence"],
        "entities": fields["entities"],
        "use_case_id": to_integer(fields["use_case_id"]),
    }
    reject_reason = F.when(
        has_conversion_error(to_integer, fields["use_case_id"]), "bad_use_case"
    )
    return _select_typed_columns(records, typed_columns, reject_reason)


def cast_catalog_records(
    records: DataFrame,
    fields: Mapping[str, Column],
    to_integer: Converter = integer_field,
) -> DataFrame:
    """Replace ``fields`` and ``problem`` with typed label catalog columns and ``reject_reason``."""
    id_fields = fields["id"], fields["use_case_id"], fields["user_id"]
    reject_reason = (
        F.when(has_conversion_error(to_integer, *id_fields), "bad_number")
        .when(has_conversion_error(flag_field, fields["status"]), "bad_status")
        .when(
            has_conversion_error(time_field, fields["created"], fields["updated"]),
            "bad_time",
        )
    )
    typed_columns = {
        "entity_id": to_integer(fields["id"]),
        "entity_name": fields["name"],
        "status": flag_field(fields["status"]),
        "created": time_field(fields["created"]),
        "updated": time_field(fields["updated"]),
        "use_case_id": to_integer(fields["use_case_id"]),
        "user_id": to_integer(fields["user_id"]),
    }
    return _select_typed_columns(records, typed_columns, reject_reason)


def parse_training_records(records: DataFrame) -> DataFrame:
    """Add sentence, entities, use_case_id and ``reject_reason``; drop header records."""
    return cast_training_records(*_split_records(records, TRAINING_CSV_FIELDS))


def parse_catalog_records(records: DataFrame) -> DataFrame:
    """Add the label catalog columns and ``reject_reason``; drop header records."""
    return cast_catalog_records(*_split_records(records, CATALOG_CSV_FIELDS))
