"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash, as 64 bits would collide on a corpus with billions of values."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def is_valid_vector(vector: Column) -> Column:
    """Check that all elements are finite and at least one is non-zero. Never returns null."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nondeterministic_arrow_udf(return_type: str) -> Callable:
    """Return a decorator for an Arrow UDF that must be evaluated only once per row.

    Spark inlines a deterministic UDF into every expression and filter that uses its result.
    """
    return lambda func: F.arrow_udf(func, return_type).asNondeterministic()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
