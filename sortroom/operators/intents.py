"""One-vs-rest multinomial naive Bayes for classifying text into an application's use cases.

A classifier is stored as a table of *counts*: the frequency of each term in each class. The empty
term is a sentinel counted once per training row, so it holds the class sizes. Counts are additive,
so fitting is a single aggregation and incremental updates do not need to reread older rows.

``keys`` lists the columns that identify a classifier. By default this is the application;
experiments add a fold or a quarter so that all their classifiers are fitted and applied at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.functions.arrays import sorted_list
from sortroom.functions.numbers import fraction_sort_key, sum_if
from sortroom.functions.text import terms
from sortroom.operators.scaling import join_summary, top_n_per_group

APPLICATION_KEY = ("application_id",)
COUNT_KEY = ("application_id", "use_case_id", "term")
ROW_COUNT_TERM = ""
DEFAULT_ALPHA = 1.0


def with_application(
    examples: DataFrame, use_cases: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the application of each example's use case. An inner join drops rows without one."""
    assigned_use_cases = use_cases.filter(F.col("application_id").isNotNull())
    return join_summary(
        examples, assigned_use_cases, "use_case_id", how, spread_by="example_id"
    )


def validate_rows(rows: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for valid training rows."""
    reject_reason = (
        F.when(F.col("sentence").isNull(), "no_sentence")
        .when(F.col("use_case_id").isNull(), "no_use_case")
        .when(F.col("application_id").isNull(), "no_application")
    )
    return rows.withColumn("reject_reason", reject_reason)


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any column required for training."""
    return rows.dropna(subset=["sentence", "use_case_id", "application_id"])


def fit(rows: DataFrame, keys: Sequence[str] = APPLICATION_KEY) -> DataFrame:
    """Fit classifiers on ``rows`` and return their per-class term counts."""
    term = F.explode(F.array_append(terms(F.col("sentence")), ROW_COUNT_TERM))
    return (
        rows.select(*keys, "use_case_id", term.alias("term"))
        .groupBy(*keys, "use_case_id", "term")
        .agg(F.count("*").alias("n"), F.lit(DEFAULT_ALPHA).alias("alpha"))
    )


def merge(saved_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return merged counts for the applications in ``new_counts``, preserving any saved alpha."""
    alphas = (
        saved_counts.filter(F.col("term") == ROW_COUNT_TERM)
        .select("application_id", "alpha", F.lit(True).alias("is_saved"))
        .unionByName(
            new_counts.select("application_id", "alpha", F.lit(False).alias("is_saved"))
        )
        .groupBy("application_id")
        .agg(
            F.max_by("alpha", "is_saved").alias("alpha"),
            F.bool_and("is_saved").alias("idle"),
        )
        .filter(~F.col("idle"))
        .drop("idle")
    )
    combined_counts = saved_counts.unionByName(new_counts).drop("alpha")
    return (
        join_summary(combined_counts, alphas, "application_id", spread_by="term")
        .groupBy(*COUNT_KEY)
        .agg(F.sum("n").alias("n"), F.max("alpha").alias("alpha"))
    )


def _class_sizes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_row_count = F.col("term") == ROW_COUNT_TERM
    return counts.groupBy(*keys, "use_case_id").agg(
        sum_if(is_row_count, "n").alias("class_docs"),
        sum_if(~is_row_count, "n").alias("class_terms"),
    )


def with_class_sizes(counts: DataFrame) -> DataFrame:
    """Return non-sentinel term counts with each class's training row and term occurrence totals."""
    term_counts = counts.filter(F.col("term") != ROW_COUNT_TERM).select(*COUNT_KEY, "n")
    return join_summary(
        term_counts,
        _class_sizes(counts, APPLICATION_KEY),
        COUNT_KEY[:2],
        spread_by="term",
    )


def profiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each classifier: sorted ``classes`` with their sizes, totals and vocabulary size."""
    vocabulary_sizes = counts.groupBy(*keys).agg(
        (F.count_distinct("term") - 1).alias("vocabulary")
    )
    class_stats = F.struct("use_case_id", "class_docs", "class_terms")
    return (
        _class_sizes(counts, [*keys, "alpha"])
        .unionByName(vocabulary_sizes, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            sorted_list(F.when(F.col("use_case_id").isNotNull(), class_stats)).alias(
                "classes"
            ),
            F.sum("class_docs").alias("trained"),
            F.sum("class_terms").alias("all_terms"),
            F.max("alpha").alias("alpha"),
            F.max("vocabulary").alias("vocabulary"),
        )
    )


def term_evidence(n: Column, rest_n: Column, alpha: Column) -> Column:
    """Return the term-dependent part of a term's weight: the smoothed log count ratio."""
    return F.log((n + alpha) / (rest_n + alpha))


def size_penalty(class_terms: Column, alpha: Column) -> Column:
    """Return the class-size normalization of a term's weight. Requires the ``profiles`` columns."""
    pseudocounts = alpha * F.col("vocabulary")
    return F.log(
        (F.col("all_terms") - class_terms + pseudocounts) / (class_terms + pseudocounts)
    )


def term_weights(counts: DataFrame) -> DataFrame:
    """Compute the log-odds contributed by one occurrence of each term seen in a class.

    A class without terms gets one row with the empty term, ``n`` = 0 and a null weight.
    """
    classes = profiles(counts, APPLICATION_KEY).select(
        "application_id", "vocabulary", "all_terms", F.inline("classes")
    )
    n = F.col("n")
    alpha = F.col("alpha")
    is_term = F.col("term") != ROW_COUNT_TERM
    rest_n = F.sum(n).over(Window.partitionBy("application_id", "term")) - n
    weight = term_evidence(n, F.col("rest_n"), alpha) + size_penalty(
        F.col("class_terms"), alpha
    )
    return (
        join_summary(
            counts.withColumn("rest_n", rest_n),
            classes,
            COUNT_KEY[:2],
            spread_by="term",
        )
        .filter(is_term | (F.col("class_terms") == 0))
        .select(
            *COUNT_KEY,
            F.when(is_term, n).otherwise(0).alias("n"),
            "rest_n",
            "class_docs",
            "class_terms",
            F.when(is_term, weight).alias("weight"),
        )
    )


def top_terms(counts: DataFrame, limit: int) -> DataFrame:
    """Return the highest-weighted terms per class, for applications with more than one class."""
    class_counts = (
        counts.filter(F.col("term") == ROW_COUNT_TERM).groupBy("application_id").count()
    )
    multiclass_apps = class_counts.filter(F.col("count") > 1).select("application_id")
    weights = term_weights(counts).filter(F.col("term") != ROW_COUNT_TERM)
    weights = join_summary(
        weights, multiclass_apps, "application_id", "semi", spread_by="term"
    )
    order_by = [fraction_sort_key(F.col("n") + 1, F.col("rest_n") + 1).desc(), "term"]
    return top_n_per_group(
        weights, ["application_id", "use_case_id"], order_by, limit, "term_rank"
    ).select(
        "use_case_id", "term_rank", "application_id", "term", "n", "rest_n", "weight"
    )
