"""Bag-of-words features, as rows and as sparse vectors over each application's vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.functions.arrays import collect_list_ordered, group_consecutive
from sortroom.functions.text import terms
from sortroom.operators.placement import PARTITION, look_up_terms
from sortroom.operators.scaling import join_summary, with_running_total


def term_counts(df: DataFrame) -> DataFrame:
    """Compute the term frequency ``n`` per example and distinct term, without a shuffle."""
    sorted_terms = F.arrays_zip(F.sort_array(terms(F.col("sentence"))).alias("term"))
    grouped = df.select(
        "example_id",
        F.explode(group_consecutive(sorted_terms, "term")).alias("repeats"),
    )
    occurrences = F.col("repeats")
    return grouped.select(
        "example_id",
        occurrences[0].term.alias("term"),
        F.size(occurrences).cast("long").alias("n"),
    )


def build_vocabulary(df: DataFrame) -> DataFrame:
    """Index each application's distinct terms from 0, in code point order."""
    exploded = df.select(
        "application_id", F.explode(terms(F.col("sentence"))).alias("term")
    )
    indexed = with_running_total(
        exploded.distinct(), ["application_id"], ["term"], F.lit(1)
    )
    return indexed.select(
        "application_id", "term", F.col("total_before").alias("term_index")
    )


def count_vectors(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each row's in-vocabulary terms as ascending ``indices`` and their ``counts``."""
    key_cols = ["example_id", "application_id"]
    entries = collect_list_ordered("term_index", F.struct("term_index", "count"))
    vectors = (
        look_up_terms(
            df.select(*key_cols, "sentence"), "sentence", vocabulary, ["application_id"]
        )
        .groupBy(PARTITION, *key_cols, "term_index")
        .count()
        .groupBy(PARTITION, *key_cols)
        .agg(entries["term_index"].alias("indices"), entries["count"].alias("counts"))
    )
    vocab_sizes = vocabulary.groupBy("application_id").agg(
        F.count("*").alias("vocabulary_size")
    )
    joined = join_summary(
        vectors, vocab_sizes, "application_id", "left", spread_by="example_id"
    )
    return joined.fillna({"vocabulary_size": 0}).select(
        *key_cols, "vocabulary_size", "indices", "counts"
    )
