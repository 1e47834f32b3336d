"""Approximate aggregations using mergeable sketches with bounded state per group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.functions.hypotheses import best_score
from sortroom.functions.numbers import f1_percent
from sortroom.functions.text import terms
from sortroom.operators import confusion
from sortroom.operators.predictions import kept_entities, with_model
from sortroom.operators.scaling import with_computed

# 2^14 registers give distinct counts a standard error below one percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
BOOTSTRAP_RESAMPLES = 2_000


def _estimate_distinct_count(condition: Column, *columns: str) -> Column:
    sketch = F.hll_sketch_agg(F.when(condition, F.xxhash64(*columns)), _HLL_LG_CONFIG_K)
    return F.hll_sketch_estimate(sketch)


def estimate_vocabulary_sizes(rows: DataFrame) -> DataFrame:
    """Return exact row and term counts and the estimated classifier size per application."""
    exploded_terms = F.posexplode_outer(terms(F.col("sentence"))).alias(
        "position", "term"
    )
    is_term = F.col("term").isNotNull()
    return (
        rows.select("application_id", "use_case_id", exploded_terms)
        .groupBy("application_id")
        .agg(
            F.count_if(F.zeroifnull("position") == 0).alias("training_rows"),
            F.count("term").alias("term_occurrences"),
            _estimate_distinct_count(is_term, "term").alias("vocabulary_size"),
            _estimate_distinct_count(is_term, "use_case_id", "term").alias(
                "class_term_pairs"
            ),
        )
    )


def estimate_score_quantiles(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the best hypothesis score per model."""
    scores = with_computed(predictions, score=best_score(F.col("beams"))).dropna(
        subset="score"
    )
    quantiles = F.percentile_approx("score", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        with_model(scores, models, "threshold")
        .groupBy("model_id")
        .agg(
            F.count("*").alias("predictions"),
            F.count_if(F.col("score") < F.col("threshold")).alias("below_threshold"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))),
        )
    )


def estimate_frequent_texts(
    predictions: DataFrame, models: DataFrame, min_support: float
) -> DataFrame:
    """Find frequent entity texts (heavy hitters) per label.

    Returns every text that accounts for at least ``min_support`` of the label's kept entities, and
    none below half that fraction. The sketch is sized to keep its error below a quarter of
    ``min_support``, and the cutoff lies midway between the two bounds.
    """
    top_k, max_items_tracked = (
        F.lit(int(np.ceil(factor / min_support))) for factor in (2, 16)
    )
    sketch = F.call_function(
        "approx_top_k", F.col("ent_text"), top_k, max_items_tracked
    )
    return (
        kept_entities(predictions, models)
        .groupBy("label")
        .agg(F.count("*").alias("label_total"), sketch.alias("top"))
        .select("label", "label_total", F.inline("top").alias("ent_text", "n"))
        .filter(F.col("n") >= 0.75 * min_support * F.col("label_total"))
        .select("label", "ent_text", "label_total", "n")
    )


def estimate_model_metrics(
    documents: DataFrame, predictions: DataFrame, models: DataFrame
) -> DataFrame:
    """Estimate per-model metrics, using sketches to avoid the shuffles of exact distinct counts."""
    distinct_key = ("prediction_id", "ent_text", "row_label", "column_label")
    is_correct = confusion.is_correct_cell()
    correct_count = _estimate_distinct_count(is_correct, *distinct_key)
    annotated_spans = confusion.get_annotated_spans(documents)
    totals = (
        confusion.match_entities(
            kept_entities(predictions, models), documents, annotated_spans
        )
        .select(
            "model_id", "prediction_id", "ent_text", F.inline(confusion.entity_cells())
        )
        .groupBy("model_id")
        .agg(
            correct_count.alias("correct"),
            (
                correct_count + _estimate_distinct_count(~is_correct, *distinct_key)
            ).alias("total"),
        )
    )
    count_columns = ["annotated", "correct", "total"]
    f1 = f1_percent(F.col("correct"), F.col("annotated"), F.col("total"))
    return (
        confusion.with_annotated_count(models, documents)
        .join(totals, "model_id", "left")
        .fillna(0, count_columns)
        .select("model_id", *count_columns, f1.alias("efficiency"))
    )


def bootstrap_f1_intervals(
    example_counts: DataFrame, num_resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's F1.

    Examples with the same tp, fp and fn counts are interchangeable, so Spark aggregates them into
    one histogram per model. Each resample is then a single multinomial draw from that histogram,
    regardless of the number of examples.
    """

    def compute_interval(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("tp", "ascending"), ("wrong", "ascending")])
        tp, errors, n = (
            histogram[name].to_numpy() for name in ("tp", "wrong", "count")
        )
        model_id = histogram["model_id"][0].as_py()
        resamples = np.random.default_rng(model_id % 2**64).multinomial(
            n.sum(), n / n.sum(), num_resamples
        )
        samples = np.vstack([n, resamples])
        f1 = 200.0 * (samples @ tp) / np.maximum(samples @ (2 * tp + errors), 1)
        low, high = np.quantile(f1[1:], [0.025, 0.975], method="inverted_cdf")
        row = {"model_id": model_id, "examples": n.sum(), "f1_pct": f1[0]}
        return pa.Table.from_pylist([{**row, "f1_low": low, "f1_high": high}])

    error_count = (F.col("fp") + F.col("fn")).alias("wrong")
    histograms = example_counts.groupBy("model_id", "tp", error_count).count()
    schema = (
        "model_id bigint, examples bigint, f1_pct double, f1_low double, f1_high double"
    )
    return histograms.groupBy("model_id").applyInArrow(compute_interval, schema)
