"""Threshold tuning, champion model selection and stale model detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.functions.arrays import collect_list_ordered, or_empty, sorted_list
from sortroom.functions.numbers import sum_if
from sortroom.operators import confusion
from sortroom.operators.scaling import join_summary, with_running_total, top_n_per_group

THRESHOLD_STEPS = 20
_MODEL_THRESHOLD_STEP = -1


def _metrics_by_step(
    documents: DataFrame, predictions: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute metrics at each step from 0 to 1 and at the model's own threshold, in one pass."""
    steps = F.lit([step / THRESHOLD_STEPS for step in range(THRESHOLD_STEPS + 1)])
    thresholds = F.array_prepend(steps, F.col("threshold"))
    totals_by_reach = (
        confusion.cell_entries(documents, predictions, models, thresholds=thresholds)
        .groupBy("model_id", "reach")
        .agg(*confusion.cell_total_aggregates())
    )
    is_included = F.col("reach") >= F.col("threshold")
    totals = (
        confusion.with_annotated_count(models, documents)
        .join(totals_by_reach, "model_id", "left")
        .select(
            "model_id",
            "annotated",
            "reach",
            "correct",
            "total",
            F.posexplode(thresholds).alias("position", "threshold"),
        )
        .withColumn("step", F.col("position") + _MODEL_THRESHOLD_STEP)
        .groupBy("model_id", "step", "threshold", "annotated")
        .agg(
            sum_if(is_included, "correct").alias("correct"),
            sum_if(is_included, "total").alias("total"),
        )
    )
    return confusion.with_summary_metrics(totals).drop("errors", "correct_share_pct")


def threshold_curve(
    documents: DataFrame, predictions: DataFrame, models: DataFrame
) -> DataFrame:
    """Return each model's metrics at the thresholds 0, 0.05, ... 1."""
    return _metrics_by_step(documents, predictions, models).filter(
        F.col("step") != _MODEL_THRESHOLD_STEP
    )


def best_thresholds(
    documents: DataFrame, predictions: DataFrame, models: DataFrame
) -> DataFrame:
    """Find each model's most efficient threshold. Ties go to the current one, then the lowest."""
    candidate = F.struct("step", "threshold", "efficiency")
    sort_key = F.struct(confusion.efficiency_sort_key(), -F.col("step"))
    return (
        _metrics_by_step(documents, predictions, models)
        .groupBy("model_id")
        .agg(F.min(candidate).alias("old"), F.max_by(candidate, sort_key).alias("new"))
        .select(
            "model_id",
            F.col("old.threshold").alias("old_threshold"),
            F.col("old.efficiency").alias("old_efficiency"),
            F.col("new.threshold").alias("new_threshold"),
            F.col("new.efficiency").alias("new_efficiency"),
            (F.col("new.step") != _MODEL_THRESHOLD_STEP).alias("changed"),
        )
    )


def select_champions(
    documents: DataFrame, predictions: DataFrame, models: DataFrame
) -> DataFrame:
    """Return each use case's most efficient active model with its totals, and the runner-up."""
    active_models = models.filter("status")
    metrics = confusion.model_metrics(documents, predictions, active_models)
    order_by = [confusion.efficiency_sort_key().desc(), "model_id"]
    entry = F.struct(
        "model_id", "model_name", "efficiency", "annotated", "correct", "total"
    )
    top_two = (
        top_n_per_group(metrics, ["use_case_id"], order_by, 2, "place")
        .groupBy("use_case_id")
        .agg(
            *(
                F.get(collect_list_ordered("place", entry), i).alias(n)
                for i, n in enumerate(["best", "next"])
            )
        )
    )
    candidate_counts = active_models.groupBy("use_case_id").agg(
        F.count("*").alias("candidates")
    )
    return top_two.join(candidate_counts, "use_case_id").select(
        "use_case_id",
        "candidates",
        "best.*",
        F.col("next.model_id").alias("runner_up_id"),
        F.col("next.efficiency").alias("runner_up_efficiency"),
    )


def _examples_since_save(documents: DataFrame, models: DataFrame) -> DataFrame:
    """For each model, count its use case's examples and those created after its last save.

    Examples and saves are unioned into one timeline per use case to avoid joining models to
    examples. Null timestamps sort first, and a model with a null timestamp precedes all examples.
    """
    example_events = documents.groupBy(
        "use_case_id", F.col("created").alias("time")
    ).agg(F.lit(1).alias("turn"), F.count("*").alias("arrived"))
    save_events = models.select(
        "use_case_id",
        F.col("updated").alias("time"),
        F.when(F.col("updated").isNull(), 0).otherwise(2).alias("turn"),
        F.lit(0).alias("arrived"),
        "model_id",
    )
    events = example_events.unionByName(save_events, allowMissingColumns=True)
    order_by = ["time", "turn", "model_id"]
    timeline = with_running_total(events, ["use_case_id"], order_by, F.col("arrived"))
    return timeline.filter(F.col("model_id").isNotNull()).select(
        "model_id",
        F.col("total").alias("examples"),
        (F.col("total") - F.col("total_before")).alias("new_examples"),
    )


def stale_models(documents: DataFrame, models: DataFrame) -> DataFrame:
    """Report the examples and labels added since each model was last saved."""
    # Wrap the timestamp in a struct so that null sorts lowest; a plain min would ignore nulls.
    first_uses = (
        documents.select(
            "use_case_id", "created", F.explode("entities.label").alias("label")
        )
        .groupBy("use_case_id", "label")
        .agg(F.min(F.struct("created"))["created"].alias("since"))
        .groupBy("use_case_id")
        .agg(sorted_list(F.struct("label", "since")).alias("first_uses"))
    )
    updated = F.col("updated")
    new_uses = F.filter(
        "first_uses", lambda use: updated.isNull() | (use.since > updated)
    )
    is_stale = F.col("status").eqNullSafe(True) & (F.col("new_examples") > 0)
    return (
        join_summary(models, first_uses, "use_case_id", "left", spread_by="model_id")
        .join(_examples_since_save(documents, models), "model_id")
        .select(
            "model_id",
            "use_case_id",
            "examples",
            "new_examples",
            or_empty(new_uses["label"]).alias("new_labels"),
            is_stale.alias("needs_retraining"),
        )
    )
