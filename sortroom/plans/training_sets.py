"""Jobs that prepare each application's sentences for the intent classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.functions.text import clean_text
from sortroom.operators import intents, splits, vectors
from sortroom.plans import inputs
from sortroom.sources.tables import TableSourceLike, read_table
from sortroom.sources.workspace import OutputDir, Workspace


def training_rows_by_application(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Write the raw examples partitioned by application to allow partition pruning.

    Examples whose use case has no application are dropped. No other validation is applied.
    """
    examples = intents.with_application(
        read_table(spark, data, "training_examples"),
        read_table(spark, data, "use_cases"),
    ).select("example_id", "application_id", "use_case_id", "sentence", "entities")
    table = Workspace(spark, output_dir).table("training_rows")
    return table.replace(examples, partition_by="application_id")


def clean_sentences(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Apply the intent classifier's text normalisation to every sentence.

    Lowercases the text, removes line breaks and ASCII quotes, replaces each digit with 'digit'
    and trims whitespace. Null sentences stay null.
    """
    examples = read_table(spark, data, "training_examples")
    return examples.select("example_id", clean_text(F.col("sentence")).alias("cleaned"))


def term_counts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Convert every sentence to a bag of words.

    Returns one row per example and term with its count ``n``. A term is a run of two or more
    letters, numbers or underscores in the cleaned sentence.
    """
    return vectors.term_counts(read_table(spark, data, "training_examples"))


def count_vectors(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Save each application's training vocabulary and use it to vectorise all its sentences.

    Returns a sparse vector per example, including held-out ones, for use with other models. Terms
    are indexed in code point order, and out-of-vocabulary terms are dropped.
    """
    examples = inputs.intent_rows(spark, data)
    train_df, _ = splits.holdout_split(examples)
    table = Workspace(spark, output_dir).table("vocabularies")
    vocabulary = table.replace(
        vectors.build_vocabulary(train_df), partition_by="application_id"
    )
    return vectors.count_vectors(examples, vocabulary).select(
        "example_id",
        "application_id",
        splits.is_held_out().alias("held_out"),
        "vocabulary_size",
        "indices",
        "counts",
    )


def train_test_split(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    seed: int = splits.SPLIT_SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Create a deterministic 80/20 split per application and write each set to its own table.

    The test set gets exactly 20% of the rows, rounded up. The split depends only on the seed and
    the application's example ids.
    """
    split_df = splits.random_split(inputs.intent_rows(spark, data), seed)
    workspace = Workspace(spark, output_dir)
    train_df = workspace.table("split/training").replace(
        split_df.filter(~F.col("is_test"))
    )
    test_df = workspace.table("split/test").replace(split_df.filter("is_test"))
    return train_df.unionByName(test_df).select(
        "example_id", "application_id", "application_rows", "test_rows", "is_test"
    )
