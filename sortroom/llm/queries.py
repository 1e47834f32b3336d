"""Queries that apply each corpus operator to a full table with production settings.

Every query takes a SparkSession and the folder containing the corpus tables.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortroom.folders import new_shared_folder
from sortroom.llm import (
    bpe,
    buffers,
    curriculum,
    embedding_dedup,
    html_text,
    jaccard,
    licenses,
    line_dedup,
    neighbours,
    token_files,
    toxicity,
)
from sortroom.llm.columns import (
    nondeterministic_arrow_udf,
    sanitize_text,
    expand_struct,
)
from sortroom.llm.tables import default_tokenizer, read_corpus_table
from sortroom.operators.scaling import repartition_if_small

END_OF_DOCUMENT = 2


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", "text"
    )


def _as_uint32(ids: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = buffers.flatten_lists(ids)
    return (values[start:end].astype("<u4") for start, end in zip(offsets, offsets[1:]))


def _ids_crc32(ids: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(row) for row in _as_uint32(ids)], pa.int64())


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine >= 0.98."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return embedding_dedup.find_embedding_duplicates(
        embeddings, 0.98, group_column="label"
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a severity model (clean, mild, moderate, severe) on the labels' ``toxic`` flags."""
    labels = read_corpus_table(spark, folder, "labels")
    return toxicity.train_toxicity_model(
        _read_texts(spark, folder), labels, grade_column="toxic", flag_grades=3
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag and probability, and its expected and median grade."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, folder), build_toxicity_model(spark, folder)
    )
    return scored.select("doc_id", "toxic", "p_toxic", "severity", "grade")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license notices, plus the license and coverage of the best match."""
    scanned = licenses.scan_licenses(_read_texts(spark, folder))
    max_coverage = F.array_max("licenses.coverage")
    best_match = F.get(
        "licenses", F.array_position("licenses.coverage", max_coverage).cast("int") - 1
    )
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        F.coalesce(max_coverage, F.lit(0.0)).alias("coverage"),
        "licenses",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = bpe.load_codec(spark, tokenizer or default_tokenizer())

    @nondeterministic_arrow_udf(
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    def compute_digests(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        decoded = codec.decode(ids).cast(pa.binary()).to_pylist()
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [hashlib.sha256(row).hexdigest() for row in _as_uint32(ids)],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decoded],
        }
        return pa.record_batch(fields).to_struct_array()

    return expand_struct(
        _read_texts(spark, folder), compute_digests(sanitize_text("text"))
    ).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    extracted = html_text.extract_main_text(
        repartition_if_small(read_corpus_table(spark, folder, "pages"))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector with an id divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(
        neighbours.build_index(embeddings), queries, 20, skip_own_id=True
    )


def source_schedule(documents: DataFrame) -> DataFrame:
    """Build a warm-up schedule. Source weights cycle 1, 2, 3 in code point order, nulls last."""
    row_number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = (
        documents.select("source")
        .distinct()
        .withColumn("weight", (row_number - 1) % 3 + 1)
    )
    return curriculum.warm_up_schedule(weights)


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation and positions in the mix, sorted by first position."""
    documents = repartition_if_small(read_corpus_table(spark, folder, "documents"))
    plan = curriculum.plan_mix(
        documents, source_schedule(documents), budget=1.0, max_epochs=3
    )
    return plan.drop("text_hash").orderBy(
        F.get("positions", 0).asc_nulls_last(), "doc_id"
    )


def token_file_contents(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's start offset, token count and CRC-32.

    ``output_dir`` defaults to a new folder under ``spark.checkpoint.dir``.
    """
    path = output_dir or new_shared_folder(spark, "token-files").path
    documents = read_corpus_table(spark, folder, "documents")
    tokenizer = tokenizer or default_tokenizer()
    token_files.write_token_files(documents, path, tokenizer, end_id=END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        "n_tokens",
        F.arrow_udf(_ids_crc32, "long")("ids").alias("ids_crc32"),
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.85 on four-word shingles."""
    return jaccard.jaccard_join(
        _read_texts(spark, folder), width=4, threshold=0.85
    ).documents


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of three lines or fifty words, keeping the first, and list removed lines."""
    cleaned = line_dedup.remove_repeated_runs(_read_texts(spark, folder))
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))
