"""Jobs that compare each model's latest prediction for a document with its annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortroom.operators import estimates, span_scoring
from sortroom.operators.builds import PLAIN_TAGGER, SWEPT_TAGGER
from sortroom.plans import inputs
from sortroom.sources.tables import TableSourceLike, read_table


def _load_scored_examples(
    spark: SparkSession, data: TableSourceLike, depth: int | None = 1
) -> DataFrame:
    return span_scoring.scored_examples(*inputs.load_evaluation(spark, data), depth)


def _load_catalog_scored_examples(
    spark: SparkSession, data: TableSourceLike
) -> DataFrame:
    catalog = read_table(spark, data, "entity_catalog")
    return span_scoring.limit_to_catalog(_load_scored_examples(spark, data), catalog)


def span_scores(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Score top hypotheses by exact span match against annotations with catalogue labels.

    Returns precision, recall and F1 per model and label, and a total row for each model. Only the
    latest prediction for each example is used, and no threshold is applied.
    """
    return span_scoring.span_scores(
        _load_catalog_scored_examples(spark, data), inputs.models(spark, data)
    )


def bootstrap_span_scores(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    draws: int = estimates.BOOTSTRAP_RESAMPLES,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for span F1, to separate real differences from noise.

    Each model's scored examples are resampled ``draws`` times. Resampling is deterministic.
    """
    example_counts = span_scoring.with_example_counts(
        _load_catalog_scored_examples(spark, data)
    )
    return estimates.bootstrap_f1_intervals(example_counts, draws)


def span_error_kinds(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Classify each model's errors as wrong labels, wrong boundaries, spurious or missed spans.

    Each span in the top hypothesis is exact, wrong_label, wrong_boundary, wrong_both or spurious.
    An annotation with no overlapping span is missed. Returns counts per model, label and kind.
    """
    return span_scoring.count_error_kinds(_load_scored_examples(spark, data))


def missed_annotations(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """List each model's false negatives, and whether a lower threshold would recover them.

    ``best_score`` is the highest threshold that would recover the span, or null if there is none.
    """
    return span_scoring.missed_annotations(
        _load_scored_examples(spark, data, depth=None)
    )


def beam_recall_at_k(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute recall@k to measure the gain from considering more than the top hypothesis.

    Returns, per model and beam depth k, the annotated spans found in the top k hypotheses, and the
    examples for which one of those hypotheses is an exact match (``perfect``).
    """
    return span_scoring.recall_by_depth(
        _load_scored_examples(spark, data, max(span_scoring.BEAM_DEPTHS))
    )


def score_calibration(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compare each model's probabilities with the exact-match rate of its top hypothesis.

    Returns one row per model and score bin of width 0.1. Scores are well calibrated where
    ``mean_score`` is close to ``right_share``.
    """
    return span_scoring.calibration(_load_scored_examples(spark, data))


def model_regressions(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    first: str = PLAIN_TAGGER,
    second: str = SWEPT_TAGGER,
) -> DataFrame:
    """Count, per use case, the annotations that ``second`` gains and loses relative to ``first``.

    Only examples scored by both models are compared, each model at its own threshold. If several
    models share a name, the one with the lowest id is used.
    """
    return span_scoring.compare_models(
        *inputs.load_evaluation(spark, data), first, second
    )
