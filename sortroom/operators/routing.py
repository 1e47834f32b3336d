"""Intent classifier inference: score a text against every use case and select the best one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.arrays import bind
from sortroom.functions.numbers import sum_if, quantize_for_sum
from sortroom.operators.intents import (
    APPLICATION_KEY,
    ROW_COUNT_TERM,
    term_evidence,
    profiles,
    size_penalty,
)
from sortroom.operators.placement import PARTITION, look_up_terms
from sortroom.operators.scaling import join_summary

TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Classifiers:
    """Term counts for any number of classifiers, aggregated for scoring.

    Attributes:
        keys: The columns that identify a classifier.
        vocabulary: One row per classifier and term, with the per-class counts in ``seen``.
        profiles: One row per classifier, with its classes and totals.
    """

    keys: Sequence[str]
    vocabulary: DataFrame
    profiles: DataFrame

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str] = APPLICATION_KEY
    ) -> Classifiers:
        """Build from ``counts``, which is read several times and should be materialized."""
        class_counts = F.collect_list(
            F.struct(F.col("use_case_id").alias("class_id"), "n")
        )
        vocabulary = (
            counts.filter(F.col("term") != ROW_COUNT_TERM)
            .groupBy(*keys, "term")
            .agg(
                class_counts.alias("seen"),
                F.sum("n").alias("term_n"),
                F.max("alpha").alias("alpha"),
            )
        )
        return cls(keys, vocabulary, profiles(counts, keys))

    def materialized(self) -> Classifiers:
        """Return a materialized copy for reuse across streaming micro-batches."""
        return Classifiers(
            self.keys, materialize(self.vocabulary), materialize(self.profiles)
        )


def _sum_evidence(
    texts: DataFrame, text: str, classifiers: Classifiers, alphas: Sequence[Column]
) -> DataFrame:
    """Replace the ``text`` column with evidence summed over its in-vocabulary terms.

    ``known`` counts those terms. ``base`` is their evidence for a class that saw none of them in
    training, and ``gains`` maps each class to its additional evidence; both hold one value per
    alpha. This keeps scoring sparse: only (term, class) pairs seen in training are processed, and
    they are exploded after the last shuffle.
    """
    group_cols = [PARTITION, *texts.drop(text).columns]
    n = F.col("seen.n")
    term_n = F.col("term_n")
    is_first_class = F.col("position") == 0
    base_evidence = [term_evidence(F.lit(0), term_n, alpha) for alpha in alphas]
    # Evidence on top of ``base_evidence``, simplified to a single log because this is a hot path.
    gains = [
        F.log((n + alpha) / (term_n - n + alpha) * (term_n / alpha + 1))
        for alpha in alphas
    ]
    class_gain = F.when(F.col("class_id").isNotNull(), F.struct("class_id", "gain"))
    return (
        look_up_terms(texts, text, classifiers.vocabulary, classifiers.keys)
        .select(
            *group_cols,
            "term_n",
            "alpha",
            F.posexplode_outer("seen").alias("position", "seen"),
        )
        .groupBy(*group_cols, "seen.class_id")
        .agg(
            F.count_if(is_first_class).alias("known"),
            F.array(
                *(
                    sum_if(is_first_class, quantize_for_sum(base))
                    for base in base_evidence
                )
            ).alias("base"),
            F.array(*(F.sum(quantize_for_sum(gain)) for gain in gains)).alias("gain"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("known").alias("known"),
            F.array(*(F.sum(F.col("base")[i]) for i in range(len(alphas)))).alias(
                "base"
            ),
            F.map_from_entries(F.collect_list(class_gain)).alias("gains"),
        )
    )


def _class_scores(alpha_index: int, alpha: Column) -> Column:
    def score_class(c: Column) -> Column:
        prior = F.log(c.class_docs / (F.col("trained") - c.class_docs))
        penalty = F.when(
            F.col("known") > 0, size_penalty(c.class_terms, alpha)
        ).otherwise(0.0)
        gain = F.coalesce(
            F.try_element_at("gains", c.use_case_id)[alpha_index], F.lit(0.0)
        )
        log_odds = prior + F.col("known") * penalty + F.col("base")[alpha_index] + gain
        return F.struct(
            c.use_case_id.alias("use_case_id"),
            F.when(F.size("classes") > 1, log_odds).alias("log_odds"),
        )

    return F.when(F.col("has_text"), F.transform("classes", score_class))


def _select_best_class(scores: Column) -> Column:
    """Select the top-scoring class. Ties go to the highest ID, or the lower in a binary model."""

    def filter_ties(max_score: Column) -> Column:
        return F.filter(
            scores,
            lambda s: max_score.isNull() | (s.log_odds >= max_score - TIE_TOLERANCE),
        )

    top_classes = bind(F.array_max(scores["log_odds"]), filter_ties)
    return F.element_at(top_classes, F.when(F.size(scores) == 2, 1).otherwise(-1))


def classify(
    texts: DataFrame,
    classifiers: Classifiers,
    text: str = "sentence",
    alphas: Sequence[float] | None = None,
) -> DataFrame:
    """Replace the ``text`` column with per-class ``scores`` and the predicted class, ``choice``.

    Both are null if the text or classifier is missing, and log-odds are null for a single-class
    classifier. ``trained`` is the classifier's training row count. The other columns of ``texts``
    must uniquely identify a row and are repeated for every term, so pass only a few. ``alphas``
    overrides the saved smoothing parameter: each text is scored once per value, identified by
    ``alpha_index``.
    """
    id_cols = texts.drop(text).columns
    alpha_exprs = (
        [F.col("alpha")] if alphas is None else [F.lit(alpha) for alpha in alphas]
    )
    flagged = texts.withColumn("has_text", F.col(text).isNotNull())
    evidence = _sum_evidence(flagged, text, classifiers, alpha_exprs)
    scores = F.array(*(_class_scores(i, alpha) for i, alpha in enumerate(alpha_exprs)))
    return (
        join_summary(
            evidence, classifiers.profiles, classifiers.keys, "left", spread_by=id_cols
        )
        .select(
            *id_cols, "trained", F.posexplode(scores).alias("alpha_index", "scores")
        )
        .withColumn("choice", _select_best_class(F.col("scores")))
    )


def is_low_confidence(log_odds: Column, min_log_odds: Column | float = 0.0) -> Column:
    """Return whether ``log_odds`` is below ``min_log_odds`` (by default, a probability of 0.5).

    Always false for a single-class classifier, whose log-odds are null.
    """
    return (log_odds < min_log_odds - TIE_TOLERANCE).eqNullSafe(True)


def route(mails: DataFrame, classifiers: Classifiers) -> DataFrame:
    """Replace the body of deduplicated mails with the predicted ``use_case_id`` and ``log_odds``."""
    return classify(mails, classifiers, text="body").select(
        *mails.drop("body").columns, "choice.*"
    )
