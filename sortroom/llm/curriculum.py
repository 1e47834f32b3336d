"""Mix sources into a single training order, with weights that change over the course of training.

A schedule defines each source's weight as a piecewise linear function of progress from 0 to 1. The
area under that curve determines the source's share of the word budget, and the area up to a given
point is its cumulative word demand. A source's documents are shuffled and repeated for each epoch,
and each is positioned where cumulative demand reaches its midpoint.

Counting and positioning documents is fully distributed. Only the table with one row per source is
sorted in a single partition, to allocate the budget.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.arrays import sorted_list
from sortroom.llm.columns import unique_column_name, word_count
from sortroom.operators.scaling import join_summary, with_running_total


def plan_mix(
    documents_df: DataFrame,
    schedule_df: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document (``doc_id``, ``source``, ``text``) is sampled.

    ``schedule_df`` has the columns ``source``, ``progress`` and ``weight``. A source's weight is
    constant before its first point and after its last, and two points at the same progress form an
    upward step. Points with null or out-of-range values are ignored. The sources share ``budget``
    times the total word count. Each is capped at ``max_epochs`` times its own word count, and the
    excess is redistributed to the others by weight.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, the words ``taken``, the training ``positions`` from 0 to 1, and a
    ``text_hash``. Documents are never split, so a source misses its target by at most half a
    document. Null is treated as a regular source. Sources with no weight and texts that are null or
    have no words are never sampled. Duplicate rows all count and share the same positions. Other
    columns are ignored. The result does not depend on the input row order.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative and max_epochs must be positive")
    sizes_df = documents_df.select(
        _document_key().alias("key"), word_count("text").alias("size")
    )
    deduped_df = sizes_df.groupBy("key", "size").agg(F.count("*").alias("copies"))
    # Wrap the source in a struct to make the join key null-safe.
    deduped_df = materialize(deduped_df.withColumn("group", F.struct("key.source")))
    num_words = F.col("size") * F.col("copies")
    sources_df = deduped_df.groupBy("group").agg(F.sum(num_words).alias("source_size"))
    sources_df = _allocate_budget(
        sources_df.join(_integrate_schedule(schedule_df), "group", "left"),
        budget,
        max_epochs,
    )
    cumulative_df = with_running_total(
        deduped_df, ["group"], [F.xxhash64(F.lit(seed), "key"), "key"], num_words
    )
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("total_before")
        + num_words / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda x: (num_words > 0) & (x < F.col("target"))
    )
    positions = F.transform(
        sampled_midpoints, lambda x: _progress_at(x / F.col("target"))
    )
    plan_df = join_summary(cumulative_df, sources_df, "group", spread_by="key").select(
        "key.*",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
        F.explode(F.sequence(F.lit(1), "copies")),
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    return plan_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words,
        "positions",
        "text_hash",
    )


def apply_training_order(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return one row per planned occurrence of a document, range-sorted by a new ``position``.

    Ties are broken by ``doc_id``. Input columns are preserved, except that an existing
    ``position`` column is overwritten.
    """
    key_col = unique_column_name(documents_df, "_key")
    positions_col = unique_column_name(documents_df, "_positions")
    join_key = F.struct("doc_id", "source", "text_hash").alias(key_col)
    sampled_df = (
        plan_df.filter("taken > 0")
        .select(join_key, F.col("positions").alias(positions_col))
        .distinct()
    )
    joined_df = documents_df.withColumn(key_col, _document_key()).join(
        sampled_df, key_col
    )
    joined_df = joined_df.withColumn("position", F.explode(positions_col)).drop(
        key_col, positions_col
    )
    return joined_df.orderBy("position", "doc_id")


def with_steps(df: DataFrame) -> DataFrame:
    """Add a zero-based global row number, ``step``, to a table written in training order.

    Rows are ordered by Parquet file and row index. This is independent of Spark's input splits,
    which change as executors are added or removed. Input that is not read from Parquet is first
    materialized in its current order. Only one row per file is sorted. Input columns are preserved,
    except that an existing ``step`` column is overwritten.
    """
    file_col = unique_column_name(df, "_file")
    offset_col = unique_column_name(df, "_before")
    try:
        indexed_df = _with_file_positions(df, file_col)
    except AnalysisException:
        indexed_df = _with_file_positions(materialize(df), file_col)
    files_df = indexed_df.groupBy(file_col).agg((F.max("step") + 1).alias("rows"))
    # Sort task ids numerically: as strings, 100000 would come before 20000.
    task_id = F.regexp_extract(file_col, r"/part-(\d+)[^/]*$", 1).try_cast("long")
    offset = F.sum("rows").over(
        Window.orderBy(task_id, F.length(file_col), file_col)
    ) - F.col("rows")
    joined_df = indexed_df.join(
        materialize(files_df.select(file_col, offset.alias(offset_col))), file_col
    )
    return joined_df.withColumn("step", F.col("step") + F.col(offset_col)).drop(
        file_col, offset_col
    )


def warm_up_schedule(weights_df: DataFrame) -> DataFrame:
    """Build a schedule from a uniform to a sharpened mix, given a ``weight`` per ``source``.

    Each source's linear ramp is centred on its overall weight, so its area equals that weight and
    the total stays constant. The initial mix is as uniform as possible without any negative weight.
    """
    mean, minimum = (agg("weight").over(Window.partitionBy()) for agg in (F.avg, F.min))
    delta = F.least(F.lit(1.0), F.try_divide(minimum, mean - minimum)) * (
        mean - F.col("weight")
    )
    endpoints = F.array(
        F.col("weight") + F.col("tilt"),
        F.greatest(F.col("weight") - F.col("tilt"), F.lit(0.0)),
    )
    return weights_df.withColumn("tilt", delta).select(
        "source", F.posexplode(endpoints).alias("progress", "weight")
    )


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def _with_file_positions(df: DataFrame, file_col: str) -> DataFrame:
    """Add each row's file path as ``file_col`` and its index within that file as ``step``."""
    metadata = df.metadataColumn("_metadata")
    return df.withColumns(
        {file_col: metadata["file_path"], "step": metadata["row_index"]}
    )


def _integrate_schedule(schedule_df: DataFrame) -> DataFrame:
    """Return each source's total ``area`` and linear ``pieces``, each with its preceding area."""
    points_df = schedule_df.select(
        F.struct("source").alias("group"),
        F.col("progress").cast("double"),
        F.col("weight").cast("double"),
    ).filter("progress BETWEEN 0 AND 1 AND weight >= 0 AND weight < double('inf')")
    window = Window.partitionBy("group").orderBy("progress", "weight")
    first_weight = F.min(F.struct("progress", "weight"))["weight"]
    starts_df = points_df.groupBy("group").agg(
        F.lit(0.0).alias("progress"), first_weight.alias("weight")
    )
    width = F.lead("progress", 1, 1.0).over(window) - F.col("progress")
    weight_delta = F.coalesce(
        F.lead("weight").over(window) - F.col("weight"), F.lit(0.0)
    )
    segments_df = points_df.unionByName(starts_df).select(
        "*",
        F.try_divide(weight_delta, width).alias("slope"),
        (width * (F.col("weight") + weight_delta / 2)).alias("area"),
    )
    prior_area = F.sum("area").over(window.rowsBetween(Window.unboundedPreceding, -1))
    segments_df = segments_df.filter("area > 0").withColumn(
        "before", F.coalesce(prior_area, F.lit(0.0))
    )
    segment = F.struct("before", "progress", "weight", "slope")
    return segments_df.groupBy("group").agg(
        F.max(F.col("before") + F.col("area")).alias("area"),
        sorted_list(segment).alias("pieces"),
    )


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget in proportion to area, using water-filling to enforce per-source caps.

    Sources reach their caps in order of cap / area. Assuming any prefix of them is capped gives a
    lower bound on the level (words per unit area) for the rest, so the true level is the maximum.
    """
    area = F.coalesce("area", F.lit(0.0))
    cap = F.when(area > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, area), "group")
    capped_words = F.sum(cap).over(cap_window) - cap
    uncapped_area = F.sum(area).over(
        Window.orderBy(F.try_divide(cap, area).desc(), F.desc("group"))
    )
    level = F.try_divide(
        budget * F.sum("source_size").over(global_window) - capped_words, uncapped_area
    )
    target = F.least(cap, area * F.max("level").over(global_window))
    return (
        sources_df.withColumn("level", level).withColumn("target", target).drop("level")
    )


def _progress_at(fraction: Column) -> Column:
    """Return the progress where a source's cumulative demand reaches ``fraction`` of its total."""
    demand = fraction * F.col("area")
    segment = F.element_at(F.filter("pieces", lambda x: x["before"] <= demand), -1)
    residual = demand - segment["before"]
    weight = segment["weight"]
    # Solve weight * x + slope * x^2 / 2 = residual, in a form that is also valid for slope 0.
    final_weight = F.sqrt(
        F.greatest(weight * weight + 2 * segment["slope"] * residual, F.lit(0.0))
    )
    return segment["progress"] + F.coalesce(
        F.try_divide(2 * residual, weight + final_weight), F.lit(0.0)
    )
