"""Evaluate a model's latest prediction for a document against that document's gold annotations.

A *scored example* holds both in one row: the annotated ``entities`` and the ``hypotheses``, best
first. Spans are compared as sets of (start_pos, end_pos, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.functions.arrays import or_empty, sorted_list
from sortroom.functions.hypotheses import ranked_hypotheses
from sortroom.functions.numbers import f1_percent, percent
from sortroom.functions.spans import span_keys
from sortroom.operators.gold import declared_labels
from sortroom.operators.predictions import latest_predictions, with_model
from sortroom.operators.scaling import sum_by_key, join_summary, with_computed

BEAM_DEPTHS = (1, 2, 4, 8, 16)
TOTAL_LABEL = "ALL"
_COUNT_COLUMNS = ("tp", "fp", "fn")
_EXAMPLE_KEY = ("model_id", "use_case_id", "example_id")
_SPAN_KEY = ("start_pos", "end_pos", "label")


def scored_examples(
    documents: DataFrame,
    predictions: DataFrame,
    models: DataFrame,
    depth: int | None = None,
) -> DataFrame:
    """Return one row per model and scored document, with the top ``depth`` (or all) hypotheses."""
    ranked = ranked_hypotheses(F.col("beams"), depth)
    matched = with_model(
        predictions.drop("sentence"), models, "use_case_id", "threshold"
    ).select(*_EXAMPLE_KEY, "prediction_id", "threshold", ranked.alias("hypotheses"))
    annotated = documents.select("example_id", "use_case_id", "entities")
    return latest_predictions(matched).join(annotated, ["example_id", "use_case_id"])


def _span_outcomes(scored: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per example and distinct span that is ``annotated``, ``proposed`` or both.

    ``score`` is the highest score of any hypothesis containing the span, and ``ent_text`` is the
    annotated text. The grouping key includes the example key, so the aggregation reuses the
    partitioning of ``scored_examples``.
    """
    gold = F.struct(F.lit(None).cast("double").alias("score"), "entities")
    predicted = F.transform(
        "hypotheses",
        lambda h: F.struct(h.score.alias("score"), h.entities.alias("entities")),
    )
    is_annotation = F.col("score").isNull()
    return (
        scored.select(
            *_EXAMPLE_KEY, *extra_cols, F.inline(F.concat(F.array(gold), predicted))
        )
        .select(*_EXAMPLE_KEY, *extra_cols, "score", F.inline("entities"))
        .groupBy(*_EXAMPLE_KEY, *extra_cols, *_SPAN_KEY)
        .agg(
            F.bool_or(is_annotation).alias("annotated"),
            F.bool_or(~is_annotation).alias("proposed"),
            F.max(F.when(is_annotation, F.col("ent_text"))).alias("ent_text"),
            F.max("score").alias("score"),
        )
    )


def _best_hypothesis_outcomes(scored: DataFrame) -> DataFrame:
    return _span_outcomes(scored.withColumn("hypotheses", F.slice("hypotheses", 1, 1)))


def _annotation_outcomes(scored: DataFrame) -> DataFrame:
    """Return gold span outcomes, flagged ``found`` if predicted at or above the threshold."""
    is_found = (F.col("score") >= F.col("threshold")).eqNullSafe(True)
    return (
        _span_outcomes(scored, "threshold")
        .filter("annotated")
        .withColumn("found", is_found)
    )


def limit_to_catalog(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep only the annotations whose label is declared for the use case."""
    declared = declared_labels(catalog).select(
        "use_case_id", F.col("labels").alias("declared")
    )
    valid_entities = F.filter(
        "entities", lambda e: F.array_contains(or_empty("declared"), e.label)
    )
    joined = join_summary(
        scored, declared, "use_case_id", "left", spread_by="example_id"
    )
    return joined.withColumn("entities", valid_entities).drop("declared")


def _best_entities() -> Column:
    return or_empty(F.get("hypotheses", 0).entities)


def with_example_counts(scored: DataFrame) -> DataFrame:
    """Add ``tp``, ``fp`` and ``fn`` of the best hypothesis to every scored example."""
    gold = span_keys(F.col("entities"))
    predicted = span_keys(_best_entities())
    tp = F.size(F.array_intersect("wanted", "proposed"))
    return (
        with_computed(scored, wanted=gold, proposed=predicted)
        .withColumns(
            {"tp": tp, "fp": F.size("proposed") - tp, "fn": F.size("wanted") - tp}
        )
        .drop("wanted", "proposed")
    )


def with_span_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 percentages computed from ``tp``, ``fp`` and ``fn``."""
    tp, fp, fn = map(F.col, _COUNT_COLUMNS)
    return counts.withColumns(
        {
            "precision_pct": percent(tp, tp + fp),
            "recall_pct": percent(tp, tp + fn),
            "f1_pct": f1_percent(tp, tp + fn, tp + fp),
        }
    )


def span_totals(scored: DataFrame, key: str) -> DataFrame:
    """Aggregate the best hypotheses' exact-match counts and metrics over all labels by ``key``."""
    return with_span_metrics(
        sum_by_key([with_example_counts(scored).select(key, *_COUNT_COLUMNS)], [key])
    )


def span_scores(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the best hypotheses' exact-match metrics per label, plus a total row per model."""
    is_gold = F.col("annotated")
    is_predicted = F.col("proposed")
    by_label = (
        _best_hypothesis_outcomes(scored)
        .groupBy("model_id", "label")
        .agg(
            F.count_if(is_gold & is_predicted).alias("tp"),
            F.count_if(~is_gold).alias("fp"),
            F.count_if(~is_predicted).alias("fn"),
        )
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumn(
            "label", F.when(F.col("is_total"), TOTAL_LABEL).otherwise(F.col("label"))
        )
    )
    empty_totals = models.select(
        "model_id", F.lit(True).alias("is_total"), F.lit(TOTAL_LABEL).alias("label")
    )
    return with_span_metrics(
        sum_by_key([by_label, empty_totals], ["model_id", "is_total", "label"])
    )


def scores_as_json(scores: DataFrame) -> DataFrame:
    """Convert ``span_scores`` to each model's ``f1_pct`` and registry ``evaluation_score`` JSON."""
    metric_cols = {"p": "precision_pct", "r": "recall_pct", "f": "f1_pct"}
    is_total = F.col("is_total")
    overall = {
        key: F.max(F.when(is_total, F.col(name))) for key, name in metric_cols.items()
    }
    label_metrics = F.struct(
        *(F.col(name).alias(key) for key, name in metric_cols.items())
    )
    by_label = F.map_from_entries(
        sorted_list(F.when(~is_total, F.struct("label", label_metrics)))
    )
    report = F.struct(
        *(value.alias(f"ents_{key}") for key, value in overall.items()),
        by_label.alias("ents_per_type"),
    )
    return scores.groupBy("model_id").agg(
        overall["f"].alias("f1_pct"), F.to_json(report).alias("evaluation_score")
    )


def missed_annotations(scored: DataFrame) -> DataFrame:
    """Return gold spans not predicted at or above the threshold, with their best score, if any."""
    missed = _annotation_outcomes(scored).filter(~F.col("found"))
    return missed.select(
        "model_id",
        "example_id",
        *_SPAN_KEY,
        "ent_text",
        F.col("score").alias("best_score"),
    )


def compare_models(
    documents: DataFrame,
    predictions: DataFrame,
    models: DataFrame,
    first: str,
    second: str,
) -> DataFrame:
    """Count the gold spans found by both, one or neither of two named models.

    Counts are per use case and label, and cover only examples that both models have scored.
    """
    sides = {"first_model_id": first, "second_model_id": second}
    model_id = F.col("model_id")
    min_ids = (
        F.min(F.when(F.col("model_name") == name, model_id)).alias(side)
        for side, name in sides.items()
    )
    model_pairs = models.groupBy("use_case_id").agg(*min_ids).dropna()
    compared_ids = model_pairs.select(F.explode(F.array(*sides)).alias("model_id"))
    compared_models = models.join(compared_ids, "model_id", "semi")
    outcomes = _annotation_outcomes(
        scored_examples(documents, predictions, compared_models)
    )
    by_first = F.col("by_first")
    by_second = F.col("by_second")
    return (
        join_summary(outcomes, model_pairs, "use_case_id", spread_by="example_id")
        .groupBy("use_case_id", *sides, "example_id", *_SPAN_KEY)
        .agg(
            F.max(F.when(model_id == F.col("first_model_id"), F.col("found"))).alias(
                "by_first"
            ),
            F.max(F.when(model_id == F.col("second_model_id"), F.col("found"))).alias(
                "by_second"
            ),
        )
        .dropna(subset=["by_first", "by_second"])
        .groupBy("use_case_id", "label", *sides)
        .agg(
            F.count_if(by_first & by_second).alias("found_by_both"),
            F.count_if(by_first & ~by_second).alias("only_first"),
            F.count_if(~by_first & by_second).alias("only_second"),
            F.count_if(~by_first & ~by_second).alias("found_by_neither"),
        )
    )


def recall_by_depth(scored: DataFrame) -> DataFrame:
    """Compute recall@k per model and beam depth k, over the union of the top k hypotheses."""
    span_sets = with_computed(
        scored,
        wanted=span_keys(F.col("entities")),
        candidates=F.transform(
            "hypotheses", lambda hypothesis: span_keys(hypothesis.entities)
        ),
    )

    def evaluate_at_depth(k: Column) -> Column:
        top_k = F.slice("candidates", 1, k)
        return F.struct(
            k.alias("k"),
            F.size(F.array_intersect("wanted", F.flatten(top_k))).alias("found"),
            F.array_contains(top_k, F.col("wanted")).alias("is_perfect"),
        )

    depth_metrics = F.inline(F.transform(F.lit(list(BEAM_DEPTHS)), evaluate_at_depth))
    return (
        span_sets.select(
            "model_id", F.size("wanted").alias("gold_spans"), depth_metrics
        )
        .groupBy("model_id", "k")
        .agg(
            F.count("*").alias("examples"),
            F.sum("gold_spans").alias("gold_spans"),
            F.sum("found").alias("found"),
            F.count_if("is_perfect").alias("perfect"),
        )
        .withColumn("recall_pct", percent(F.col("found"), F.col("gold_spans")))
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compute the best hypothesis's exact-match rate per model and score bin of width 0.1."""
    score = F.get("hypotheses", 0).score
    bin_edges = F.lit([i / 10 for i in range(1, 10)])
    is_exact_match = span_keys(_best_entities()) == span_keys(F.col("entities"))
    return (
        scored.filter(score.isNotNull())
        .withColumn(
            "score_bin", F.size(F.filter(bin_edges, lambda edge: edge <= score))
        )
        .groupBy("model_id", "score_bin")
        .agg(
            F.count("*").alias("examples"),
            F.count_if(is_exact_match).alias("right_examples"),
            F.avg(score).alias("mean_score"),
        )
        .withColumn("right_share", F.col("right_examples") / F.col("examples"))
    )


def _overlaps(is_target: Column, *partition_cols: str) -> Column:
    """Check whether a span overlaps a target span with the same example and ``partition_cols``.

    With spans ordered by start, only the running maximum end and the next start are needed.
    """
    start, end = F.col("start_pos"), F.col("end_pos")
    running_window = Window.partitionBy(*_EXAMPLE_KEY, *partition_cols).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_nonempty_target = is_target & (start < end)
    max_end = F.max(F.when(is_nonempty_target, end)).over(running_window.orderBy(start))
    next_start = F.min(F.when(is_nonempty_target, start)).over(
        running_window.orderBy(start.desc())
    )
    return (start < end) & ((max_end > start) | (next_start < end)).eqNullSafe(True)


def count_error_kinds(scored: DataFrame) -> DataFrame:
    """Count exact matches, label or boundary errors, and unmatched spans per model and label."""
    is_gold = F.col("annotated")
    is_predicted = F.col("proposed")
    boundary_window = Window.partitionBy(*_EXAMPLE_KEY, "start_pos", "end_pos")
    kind = (
        F.when(~is_predicted, F.when(~_overlaps(is_predicted), "missed"))
        .when(is_gold, "exact")
        .when(F.bool_or(is_gold).over(boundary_window), "wrong_label")
        .when(_overlaps(is_gold, "label"), "wrong_boundary")
        .when(_overlaps(is_gold), "wrong_both")
        .otherwise("spurious")
    )
    return (
        _best_hypothesis_outcomes(scored)
        .select("model_id", "label", kind.alias("kind"))
        .filter(F.col("kind").isNotNull())
        .groupBy("model_id", "label", "kind")
        .agg(F.count("*").alias("n"))
    )
