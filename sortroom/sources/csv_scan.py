"""Split multiline CSV files into records in parallel, even within a single large file.

A quoted line break does not end a record, so record boundaries depend on all preceding input.
However, a line can only start inside or outside quotes. Each file split is evaluated for both
start states, and one summary row per split is then enough to resolve the actual state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortroom.folders import Folder, materialize
from sortroom.functions.arrays import collect_list_ordered
from sortroom.functions.csv_records import has_unclosed_quote, parse_record_fields
from sortroom.operators.scaling import join_summary
from sortroom.sources.versions import few_listing_tasks


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-header records from a file, or from the .csv and .txt files under a folder.

    Each row has the ``file``, a 1-based ``record_no``, the raw ``csv_text`` without its trailing
    LF or CRLF, and the file's field names in ``header`` (null if the header is malformed).
    """
    lines = materialize(_read_lines_with_quote_states(spark, path))
    lines = join_summary(
        lines, _split_start_states(lines), ["file", "split"], spread_by="line_no"
    )
    record_no = F.col("records_before") + _select_by_start_state(
        "records_if_out", "records_if_in"
    )
    text = F.array_join(
        collect_list_ordered(F.struct("split", "line_no"), F.col("line")), "\n"
    )
    records = lines.groupBy("file", record_no.alias("record_no"))
    records = materialize(
        records.agg(F.regexp_replace(text, r"\r\z", "").alias("csv_text"))
    )
    field_names = parse_record_fields(F.col("csv_text")).alias("header")
    headers = records.filter("record_no = 0").select("file", field_names)
    return join_summary(
        records.filter("record_no > 0"), headers, "file", spread_by="record_no"
    )


def _accumulate_quote_states(
    df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Compose per-row quote state transitions cumulatively within each window partition.

    ``open_if_out`` and ``open_if_in`` indicate whether a quote is open after the row, for each
    start state. A transition can preserve the state, toggle it, or reset it to a fixed value.
    After a reset, later states no longer depend on the start state.
    """
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if_out = F.col("open_if_out")
    if_in = F.col("open_if_in")
    is_flipped = F.col("is_flipped")
    df = df.withColumn("is_flipped", F.count_if(if_out & ~if_in).over(window) % 2 == 1)
    last_reset = F.last(
        F.when(if_out == if_in, if_out != is_flipped), ignorenulls=True
    ).over(window)
    start_states = {"open_if_out": False, "open_if_in": True}
    states = {
        name: F.coalesce(last_reset, F.lit(start)) != is_flipped
        for name, start in start_states.items()
    }
    return df.withColumns(states).drop("is_flipped")


def _read_lines_with_quote_states(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its ending quote state and the count of prior records in its split."""
    pattern = None if Folder(spark, path).is_file() else "*.{csv,CSV,txt}*"
    with few_listing_tasks(spark):
        lines = spark.read.text(
            path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
        )
    lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        has_unclosed_quote(F.col("value")).alias("open_if_out"),
        has_unclosed_quote(F.concat(F.lit('"'), "value")).alias("open_if_in"),
    )
    window = Window.partitionBy("file", "split").orderBy("line_no")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    record_counts = {
        state: F.count_if(~F.col(f"open_if_{state}")).over(window)
        for state in ("out", "in")
    }
    lines = _accumulate_quote_states(lines, ["file", "split"], "line_no")
    return lines.withColumns(
        {f"records_if_{state}": count for state, count in record_counts.items()}
    )


def _select_by_start_state(if_out: str, if_in: str) -> Column:
    return F.when(F.col("begins_in"), F.col(if_in)).otherwise(F.col(if_out))


def _split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's start state (``begins_in``) and record offset (``records_before``)."""
    last_line = F.max(
        F.struct(
            "line_no", "open_if_out", "open_if_in", "records_if_out", "records_if_in"
        )
    )
    splits = (
        lines.groupBy("file", "split").agg(last_line.alias("own")).select("*", "own.*")
    )
    window = Window.partitionBy("file").orderBy("split")
    splits = _accumulate_quote_states(splits, ["file"], "split")
    splits = splits.withColumn("begins_in", F.lag("open_if_out", 1, False).over(window))
    ends_record = ~_select_by_start_state("own.open_if_out", "own.open_if_in")
    record_count = _select_by_start_state(
        "records_if_out", "records_if_in"
    ) + ends_record.cast("int")
    record_offset = (F.sum(record_count).over(window) - record_count).alias(
        "records_before"
    )
    return splits.select("file", "split", "begins_in", record_offset)
