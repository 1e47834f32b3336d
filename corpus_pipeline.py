"""Preprocessing pipeline that converts raw documents to token ids in training order.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables, and
consumes the full output of the previous stage. All stages but the last return the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.llm import bpe, curriculum, jaccard, line_dedup, queries, toxicity
from sortroom.llm.tables import DOCUMENT_COLUMNS, default_tokenizer, read_corpus_table
from sortroom.operators.scaling import repartition_if_small


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are non-toxic."""
    scored_df = toxicity.score_toxicity(
        repartition_if_small(docs), queries.build_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(~F.col("toxic")).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of three lines or fifty words, keeping the first occurrence.

    Recomputes ``n_chars`` for modified documents and drops any that become blank. Texts that were
    already null or blank are kept.
    """
    deduped_df = line_dedup.remove_repeated_runs(
        repartition_if_small(docs.select(*DOCUMENT_COLUMNS))
    )
    is_changed = F.size("removed_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = deduped_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Null texts
    and texts without words are never clustered and are kept.
    """
    return jaccard.drop_near_duplicates(
        repartition_if_small(docs.select(*DOCUMENT_COLUMNS)), width=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled 0 to 3 times according to the mix plan.

    Null texts and texts without words are never sampled.
    """
    mix_plan = curriculum.plan_mix(docs, queries.source_schedule(docs))
    return curriculum.apply_training_order(docs, mix_plan).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's training ``step``, token ``ids`` and whether they decode back to its text.

    Null texts are treated as empty.
    """
    ordered_df = curriculum.with_steps(docs.select(*DOCUMENT_COLUMNS))
    encoded_df = bpe.encode_texts(
        ordered_df, bpe.load_codec(spark, default_tokenizer())
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "step", "doc_id", "lang", "source", n_tokens, "ids", "round_trip"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
