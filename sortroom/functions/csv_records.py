"""Strict parsing of individual CSV records and fields.

``from_csv`` repairs malformed quotes and pads short records, which would silently invalidate
offsets into the text. These parsers reject any record that is not fully valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_TIMESTAMP_TZ_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:\.[0-9]{1,6})?[+-](?:(?:0[0-9]|1[0-7])(?::[0-5][0-9])?|18(?::00)?)\z"
)


def has_unclosed_quote(prefix: Column) -> Column:
    """Return whether an otherwise valid record prefix ends inside a quoted field."""
    return prefix.rlike(rf'\A(?:(?:{_FIELD}),)*+"(?:[^"]++|"")*+\z')


def parse_record_fields(record: Column, width: int | None = None) -> Column:
    """Parse a record into an array of unquoted fields, with empty fields as null.

    Returns null if the record is malformed, or if ``width`` is set and the field count differs.
    """

    def unquote(field: Column) -> Column:
        value = F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
        return F.when(~field.isin("", '""'), value)

    terminated = F.concat(record, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),"), 1)
    quantifier = "++" if width is None else f"{{{width}}}"
    is_valid = terminated.rlike(rf"\A(?:(?:{_FIELD}),){quantifier}\z")
    return F.when(is_valid, F.transform(fields, unquote))


def integer_field(field: Column) -> Column:
    """Parse a digits-only field as a bigint, or return null if invalid."""
    return F.when(field.rlike(r"\A[0-9]++\z"), field.try_cast("bigint"))


def signed_field(field: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint, or return null if invalid."""
    return F.when(field.rlike(r"\A-?[0-9]++\z"), field.try_cast("bigint"))


def flag_field(field: Column) -> Column:
    """Parse exactly ``True`` or ``False`` as a boolean, or return null for any other value."""
    return F.when(field == "True", True).when(field == "False", False)


def time_field(field: Column) -> Column:
    """A real date and time with a zone offset, like ``2023-05-04 09:12:00.25+05:30``, else null."""
    return F.when(field.rlike(_TIMESTAMP_TZ_PATTERN), field.try_cast("timestamp"))
