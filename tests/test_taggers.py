"""Tests for entity tagger output invariants, accuracy and reproducibility."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortroom.operators import gold, pretraining, sweep, tagger
from tests.support import (
    group_by_key,
    rows,
    utc,
    values,
)


def get_spans(entities):
    return {(e["start_pos"], e["end_pos"], e["label"]) for e in entities}


def get_labels(documents):
    return sorted({e["label"] for document in documents for e in document["entities"]})


def assert_valid_spans(entities, sentence, labels):
    assert all(a["end_pos"] <= b["start_pos"] for a, b in itertools.pairwise(entities))
    for e in entities:
        assert 0 <= e["start_pos"] < e["end_pos"] <= len(sentence)
        assert e["ent_text"] == sentence[e["start_pos"] : e["end_pos"]]
        assert e["label"] in labels


def compute_micro_f1(predictions, documents):
    span_sets = [
        (
            get_spans(row["entities"]),
            get_spans(documents[row["example_id"]]["entities"]),
        )
        for row in predictions
    ]
    return (
        200
        * sum(len(a & b) for a, b in span_sets)
        / sum(len(a) + len(b) for a, b in span_sets)
    )


def test_fits_and_tags_long_text_without_truncation(spark):
    line = "Your order AB-17 has left our store. "
    repeats = 5_000
    spans_literal = repr(
        [(len(line) * i + 11, len(line) * i + 16, "Order") for i in range(repeats)]
    )
    schema = "example_id long, sentence string, entities string, use_case_id long"
    examples_df = spark.createDataFrame([(1, line * repeats, spans_literal, 1)], schema)
    documents_df = gold.to_annotated_documents(examples_df)
    tagged_df = tagger.tag(documents_df, tagger.fit(documents_df))
    entity_counts_df = (
        tagged_df.select(F.inline("entities")).groupBy("ent_text", "label").count()
    )
    assert values(entity_counts_df, "ent_text", "label", "count") == [
        ("AB-17", "Order", repeats)
    ]


def test_large_vocabulary_has_no_word_feature_collisions(spark):
    examples_df = spark.range(2_000).selectExpr(
        "id AS example_id",
        "1L AS use_case_id",
        "'[]' AS entities",
        "array_join(sequence(100 * id, 100 * id + 99), ' ') AS sentence",
    )
    parameters_df = tagger.fit(gold.to_annotated_documents(examples_df)).parameters
    assert parameters_df.filter("pmod(feature, 8) = 4").count() == 200_000


def test_pooled_counts_keep_all_tags_per_feature(spark):
    examples_df = spark.range(40).selectExpr(
        "id AS example_id",
        "id AS use_case_id",
        "'Monday' AS sentence",
        """format_string("[(0, 6, 'Day%d')]", id) AS entities""",
    )
    parameters_df = tagger.fit(gold.to_annotated_documents(examples_df)).parameters
    pooled_df = pretraining.pool_counts(parameters_df, min_use_cases=1)
    assert set(values(pooled_df.groupBy("feature").count(), "count")) == {(40,)}


def compute_word_classes(spark, vectors, sample_size):
    records = [(word, vector.tolist()) for word, vector in vectors.items()]
    words_df = spark.createDataFrame(records, "word string, vector array<float>")
    clusters = group_by_key(
        rows(pretraining.cluster_words(words_df, sample_size)), "word_class"
    )
    return sorted(
        sorted(row["word"] for row in members) for members in clusters.values()
    )


@pytest.mark.parametrize("sample_size", [8, 1_000])
def test_finds_small_word_classes_in_large_vocabulary(spark, sample_size):
    # Synthetic vectors: one large cluster, ten small ones, three singletons and a zero vector.
    rng = np.random.default_rng(1)
    cluster_sizes = [300, *[2, 3] * 5, 1, 1, 1]
    true_clusters = [
        [f"w{cluster_id}-{i}" for i in range(size)]
        for cluster_id, size in enumerate(cluster_sizes)
    ]
    vectors = {
        word: np.eye(16)[cluster_id] + rng.normal(0, 0.05, 16)
        for cluster_id, members in enumerate(true_clusters)
        for word in members
    }
    clusters = compute_word_classes(spark, vectors | {"nil": np.zeros(16)}, sample_size)
    assert clusters == sorted(
        sorted(members) for members in true_clusters if len(members) > 1
    )


def test_unclustered_word_pairs_are_below_similarity_threshold(spark):
    # Synthetic vectors with no underlying cluster structure.
    unit_vectors = np.random.default_rng(2).normal(size=(150, 16))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    clusters = compute_word_classes(
        spark, {str(i): vector for i, vector in enumerate(unit_vectors)}, sample_size=40
    )
    unclustered = np.delete(
        unit_vectors, [int(word) for members in clusters for word in members], axis=0
    )
    assert len(unclustered) > 1 and np.triu(unclustered @ unclustered.T, 1).max() < 0.65
