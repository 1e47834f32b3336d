"""Skew-resistant joins, rankings and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.folders import materialize

# Salt buckets per join key. The lookup side is replicated once per salt, so a summary with a row
# per model or use case gets many, and a lookup with a row per term or annotation gets few.
SUMMARY_SALTS = 32
LOOKUP_SALTS = 4
# Spark's minimum file split size. Parsing far less data is already enough work for one task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10

ColumnNames = str | Sequence[str]


def _as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's ``spark.sql.shuffle.partitions``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_limit(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner puts the rows within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(rows) <= broadcast_limit(rows)


def with_size_stats(summary: DataFrame) -> DataFrame:
    """Materialize a summary if accurate size statistics could enable a broadcast join.

    Spark estimates an aggregate's size from its input. By the time adaptive query execution (AQE)
    sees the actual size, the large side of the join is already shuffled. Materializing avoids that.
    """
    exceeds_threshold = 0 < broadcast_limit(summary) < _estimated_bytes(summary)
    return materialize(summary) if exceeds_threshold else summary


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table by its first column if it has too few input splits to use all cores.

    Call this before expensive per-row work. Large tables are returned unchanged.
    """
    size_bytes = _estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    num_splits = 1 + size_bytes // _MIN_SPLIT_BYTES
    return df.repartition(num_tasks, df.columns[0]) if num_tasks > num_splits else df


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    spread_by: ColumnNames,
    salts: int = LOOKUP_SALTS,
) -> DataFrame:
    """Join rows with a potentially skewed key to a lookup table that has few rows per key.

    Spark broadcasts a lookup within ``spark.sql.autoBroadcastJoinThreshold`` automatically. A larger
    one is replicated ``salts`` times, and ``rows`` is salted by a hash of ``spread_by``. Salting
    also forces a dedicated shuffle on both sides, which AQE needs in order to split any partition
    that is still skewed. ``how`` must be inner, left, semi or anti.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, _as_list(on), how)
    salt = F.pmod(F.xxhash64(*_as_list(spread_by)), F.lit(salts)).cast("int")
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*_as_list(on), "_salt"], how)
        .drop("_salt")
    )


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    spread_by: ColumnNames,
) -> DataFrame:
    """Apply ``join_lookup`` to a summary with a few rows per model, use case or application."""
    return join_lookup(
        rows,
        with_size_stats(summary),
        on,
        how,
        spread_by=spread_by,
        salts=SUMMARY_SALTS,
    )


def join_without_broadcast(
    left: DataFrame, right: DataFrame, on: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast, regardless of size estimates.

    The planner ignores row growth from explode and assumes narrow rows are as small in memory as on
    disk. Either underestimate can collect millions of rows into a single process.
    """
    return left.join(right.hint("merge"), _as_list(on), how)


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once.

    Spark inlines a regular column's expression into every filter that uses it, which would parse a
    text several times. Wrapping the expressions in a generator acts as an optimizer barrier.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a skewed group is never sent to one
    task in full.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def with_running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add each group's exclusive running sum of ``amount`` (``total_before``) and its ``total``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned evenly and
    only the subtotals are combined across partitions. ``order_by`` must have no ties and
    ``group_cols`` must be non-null.
    """
    partitioned = rows.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    subtotals = partitioned.groupBy(*keys).agg(F.sum(amount).alias("subtotal"))
    offsets = subtotals.select(
        *keys,
        (
            F.sum("subtotal").over(group_window.orderBy("_range")) - F.col("subtotal")
        ).alias("_offset"),
        F.sum("subtotal").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, keys)
        .withColumn(
            "total_before",
            F.col("_offset") + F.sum(amount).over(running_window) - amount,
        )
        .drop("_range", "_offset")
    )


def sum_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum several tables of counts by key, in one shuffle. A missing row or column counts as 0."""
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    count_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in count_cols)
    )
