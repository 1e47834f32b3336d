"""Confusion matrices and derived metrics for entity taggers.

A retained entity with predicted label P *matches* the annotations with the same text and offsets.
It is assigned to the cell (row, column) given by the first rule that applies:

    P is never annotated in the use case    (others, others)
    a match is labelled P                   (P, P)
    there are matches                       (P, G) for each label G among them
    there is no match                       (others, P)

Each cell counts distinct (prediction, entity text) pairs, deduplicating across hypotheses and
offsets. All models are evaluated in a single query plan.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.functions.arrays import (
    collect_list_ordered,
    or_empty,
    group_consecutive,
    sorted_distinct,
    sorted_list,
)
from sortroom.functions.hypotheses import (
    extract_beam_entities,
    is_valid_and_meets_threshold,
)
from sortroom.functions.numbers import f1_percent, fraction_sort_key, percent, sum_if
from sortroom.functions.spans import OTHERS
from sortroom.operators.gold import explode_gold_spans, label_counts
from sortroom.operators.predictions import with_model
from sortroom.operators.scaling import (
    LOOKUP_SALTS,
    join_lookup,
    join_summary,
    top_n_per_group,
)

# Whether to match an entity against every document in the use case or only its own document.
Scope = Literal["corpus", "document"]

CELL_KEYS = ("model_id", "row_label", "column_label")
_SPAN_KEYS = ("use_case_id", "ent_text", "start_pos", "end_pos")
_SCOPE_KEYS = {"corpus": (), "document": ("example_id",)}


def get_annotated_spans(documents: DataFrame, scope: Scope = "corpus") -> DataFrame:
    """Group annotated spans by text and offsets, collecting their labels into ``matches``."""
    grouped_spans = explode_gold_spans(documents).groupBy(
        *_SPAN_KEYS, *_SCOPE_KEYS[scope]
    )
    return grouped_spans.agg(F.collect_set("label").alias("matches"))


def get_spans_in_label_order(documents: DataFrame) -> DataFrame:
    """Like ``get_annotated_spans``, but order each span's labels by first occurrence."""
    return (
        explode_gold_spans(documents)
        .groupBy(*_SPAN_KEYS, "label")
        .agg(F.min(F.struct("example_id", "ent_pos")).alias("first_seen"))
        .groupBy(*_SPAN_KEYS)
        .agg(collect_list_ordered("first_seen", F.col("label")).alias("matches"))
    )


def match_entities(
    entities: DataFrame,
    documents: DataFrame,
    places: DataFrame,
    salts: int = LOOKUP_SALTS,
) -> DataFrame:
    """Join ``matches`` from ``places`` and flag if the label ``is_annotated`` in the use case."""
    labels = label_counts(documents)
    flagged_entities = (
        join_summary(
            entities,
            labels,
            ["use_case_id", "label"],
            "left",
            spread_by="prediction_id",
        )
        .withColumn("is_annotated", F.col("spans").isNotNull())
        .drop("spans")
    )
    join_keys = [name for name in places.columns if name != "matches"]
    return join_lookup(
        flagged_entities,
        places,
        join_keys,
        "left",
        spread_by="prediction_id",
        salts=salts,
    )


def entity_cells() -> Column:
    """Return the array of confusion matrix cells for a matched entity."""

    def make_cell(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row_label"), column.alias("column_label"))

    label = F.col("label")
    matches = F.col("matches")
    others = F.lit(OTHERS)
    return (
        F.when(~F.col("is_annotated"), F.array(make_cell(others, others)))
        .when(matches.isNull(), F.array(make_cell(others, label)))
        .when(F.array_contains(matches, label), F.array(make_cell(label, label)))
        .otherwise(
            F.transform(matches, lambda gold_label: make_cell(label, gold_label))
        )
    )


def is_correct_cell() -> Column:
    """Check whether a cell is on the diagonal, excluding 'others'."""
    return (F.col("row_label") == F.col("column_label")) & (
        F.col("row_label") != OTHERS
    )


def _aggregate_mentions(
    predictions: DataFrame, models: DataFrame, scope: Scope
) -> DataFrame:
    """Return the entities to match, with identical mentions deduplicated and counted in ``n``.

    A *mention* is all of a prediction's entities with the same text, and is the unit that cells
    count. Aggregating before the joins reduces a canned reply that was scored a billion times to
    one row. Each group is represented by its lowest prediction_id.
    """
    thresholds = F.col("thresholds")

    def extract_entities(beam: Column) -> Column:
        max_threshold_met = F.array_max(
            F.filter(thresholds, lambda threshold: threshold <= beam.score)
        )
        return extract_beam_entities(beam, reach=max_threshold_met)

    valid_beams = F.filter(
        "beams",
        lambda beam: is_valid_and_meets_threshold(beam, F.array_min(thresholds)),
    )
    mentions = group_consecutive(
        sorted_distinct(F.flatten(F.transform(valid_beams, extract_entities))),
        "ent_text",
    )
    group_keys = ["model_id", "use_case_id", *_SCOPE_KEYS[scope]]
    return (
        with_model(predictions, models, "use_case_id", "thresholds")
        .select(*group_keys, "prediction_id", F.explode(mentions).alias("mention"))
        .groupBy(*group_keys, "mention")
        .agg(F.min("prediction_id").alias("prediction_id"), F.count("*").alias("n"))
        .select(*group_keys, "prediction_id", "n", F.inline("mention"))
    )


def cell_entries(
    documents: DataFrame,
    predictions: DataFrame,
    models: DataFrame,
    scope: Scope = "corpus",
    thresholds: Column | None = None,
    places: DataFrame | None = None,
) -> DataFrame:
    """Return (cell, ent_text, reach, n) rows whose ``n`` values sum to the cell counts.

    ``thresholds`` is an array expression over the columns of ``models``, for evaluating several
    thresholds in one pass. ``reach`` is the highest threshold the entry meets. ``places`` optionally
    supplies precomputed annotated spans for the scope.
    """
    threshold_array = F.array("threshold") if thresholds is None else thresholds
    entities = _aggregate_mentions(
        predictions, models.withColumn("thresholds", threshold_array), scope
    )
    places = get_annotated_spans(documents, scope) if places is None else places
    # Aggregation has removed the duplicates that skew the join keys, so no salting is needed.
    return (
        match_entities(entities, documents, places, salts=1)
        .select(
            "model_id",
            "prediction_id",
            "ent_text",
            "reach",
            "n",
            F.inline(entity_cells()),
        )
        .groupBy(*CELL_KEYS, "prediction_id", "ent_text", "n")
        .agg(F.max("reach").alias("reach"))
        .drop("prediction_id")
    )


def cell_counts(
    documents: DataFrame,
    predictions: DataFrame,
    models: DataFrame,
    scope: Scope = "corpus",
    places: DataFrame | None = None,
) -> DataFrame:
    """Return the non-empty cells with their count ``n``."""
    entries = cell_entries(documents, predictions, models, scope, places=places)
    return entries.groupBy(*CELL_KEYS).agg(F.sum("n").alias("n"))


def densify_matrix(
    cells: DataFrame, documents: DataFrame, models: DataFrame
) -> DataFrame:
    """Expand ``cells`` to a full square matrix per model, filling missing counts with 0.

    ``annotated`` is the number of spans annotated with the cell's column label.
    """
    axis_entry = F.struct(
        F.col("label").alias("column_label"), F.col("spans").alias("annotated")
    )
    others = F.struct(
        F.lit(OTHERS).alias("column_label"), F.lit(0).cast("long").alias("annotated")
    )
    axes = (
        label_counts(documents)
        .groupBy("use_case_id")
        .agg(sorted_list(axis_entry).alias("axis"))
    )
    all_cells = (
        join_summary(models, axes, "use_case_id", "left", spread_by="model_id")
        .select("model_id", F.array_append(or_empty("axis"), others).alias("axis"))
        .select("model_id", "axis", F.explode("axis.column_label").alias("row_label"))
        .select("model_id", "row_label", F.inline("axis"))
    )
    count_columns = [name for name in cells.columns if name not in CELL_KEYS]
    return all_cells.join(cells, list(CELL_KEYS), "left").fillna(0, count_columns)


def build_confusion_matrix(
    documents: DataFrame,
    predictions: DataFrame,
    models: DataFrame,
    scope: Scope = "corpus",
) -> DataFrame:
    """Build each model's matrix over its use case's labels and 'others', with one row per cell."""
    cells = cell_counts(documents, predictions, models, scope)
    return densify_matrix(cells, documents, models).select(*CELL_KEYS, "n")


def to_wide_matrix(matrix: DataFrame) -> DataFrame:
    """Reshape a matrix to one row per row label, with its cells in arrays and 'others' last."""
    cell = F.struct(
        (F.col("column_label") == OTHERS).alias("is_last"), "column_label", "n"
    )
    return matrix.groupBy("model_id", "row_label").agg(
        sorted_list(cell)["column_label"].alias("column_labels"),
        sorted_list(cell)["n"].alias("counts"),
        F.sum("n").alias("row_total"),
    )


def top_confused_texts(entries: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent entity texts in each error cell."""
    text_counts = (
        entries.filter(~is_correct_cell())
        .groupBy(*CELL_KEYS, "ent_text")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_n_per_group(
        text_counts, CELL_KEYS, [F.desc("n"), "ent_text"], limit, "text_rank"
    )
    return ranked.select(*CELL_KEYS, "text_rank", "ent_text", "n")


def with_annotated_count(models: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``annotated``, the number of annotated spans in the model's use case."""
    span_counts = documents.groupBy("use_case_id").agg(
        F.sum(F.size("entities")).alias("annotated")
    )
    joined = join_summary(
        models, span_counts, "use_case_id", "left", spread_by="model_id"
    )
    return joined.fillna({"annotated": 0})


def cell_total_aggregates() -> list[Column]:
    """Return cell aggregates for ``correct`` (the diagonal, excluding 'others') and ``total``."""
    return [sum_if(is_correct_cell(), "n").alias("correct"), F.sum("n").alias("total")]


def with_summary_metrics(totals: DataFrame) -> DataFrame:
    """Add summary metrics derived from ``annotated``, ``correct`` and ``total``.

    Column names follow the terminology of the registry's users: ``precision_pct`` is actually
    recall (the percentage of annotations found), and ``efficiency`` is F1.
    """
    annotated = F.col("annotated")
    correct = F.col("correct")
    total = F.col("total")
    return totals.withColumns(
        {
            "errors": total - correct,
            "precision_pct": percent(correct, annotated),
            "error_pct": percent(total - correct, total),
            "correct_share_pct": percent(correct, total),
            "efficiency": f1_percent(correct, annotated, total),
        }
    )


def efficiency_sort_key() -> Column:
    """Return a sort key that orders rows by unrounded ``efficiency`` (F1)."""
    denominator = F.greatest(F.col("annotated") + F.col("total"), F.lit(1))
    return fraction_sort_key(F.col("correct"), denominator)


def model_metrics(
    documents: DataFrame,
    predictions: DataFrame,
    models: DataFrame,
    scope: Scope = "corpus",
) -> DataFrame:
    """Return each model with its totals and summary metrics."""
    entries = cell_entries(documents, predictions, models, scope)
    totals = entries.groupBy("model_id").agg(*cell_total_aggregates())
    joined = with_annotated_count(models, documents).join(totals, "model_id", "left")
    return with_summary_metrics(joined.fillna(0, ["correct", "total"]))
