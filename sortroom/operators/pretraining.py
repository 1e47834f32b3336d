"""Build the pretrained model, shared across use cases, that a new tagger starts from.

It has two parts. Pretrained word vectors are clustered into classes, such as weekdays or towns, so
a word inherits its use case's counts for the whole class. Counts are also pooled across all use
cases, so a label that other use cases share is not learned from scratch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions import features
from sortroom.operators.scaling import (
    join_without_broadcast,
    join_summary,
    top_n_per_group,
)

VECTOR_LENGTHS = {"small": 16, "large": 64}
# Class and pooled counts are smoothed more heavily, so a word's own counts in the use case dominate.
CLASS_ALPHA = 3.0
POOLED_ALPHA = 30.0
# Minimum cosine similarity for two words to count as similar.
_SIMILARITY_THRESHOLD = 0.65
# Number of words per block when comparing against the leaders or centroids of a pass.
_BLOCK_ROWS = 256


class PretrainedModel(NamedTuple):
    """Counts ``n`` by feature and tag (``pooled``) and ``word_class`` by feature (``lexicon``)."""

    pooled: DataFrame
    lexicon: DataFrame

    def lend(self, required_features: DataFrame, parameters: DataFrame) -> DataFrame:
        """Look up pooled and word-class parameters for each required (use case, feature) row.

        ``parameters`` are the target taggers' own. Each tagger only receives tags it already has.
        """
        known_tags = parameters.filter(F.col("feature") == features.PRIOR_FEATURE)
        known_tags = known_tags.select("use_case_id", "tag")
        with_tags = join_summary(
            required_features, known_tags, "use_case_id", spread_by="feature"
        )
        pooled_counts = join_without_broadcast(
            with_tags, self.pooled, ["feature", "tag"]
        )
        observed, requested = (
            join_without_broadcast(df, self.lexicon, "feature")
            for df in (parameters, required_features)
        )
        class_keys = ["use_case_id", "word_class", "template"]
        class_counts = requested.join(
            observed.groupBy(*class_keys, "tag").agg(F.sum("n").alias("n")), class_keys
        )
        pooled_counts, class_counts = (
            df.select(
                *required_features.columns, "tag", "n", F.lit(alpha).alias("alpha")
            )
            for df, alpha in (
                (pooled_counts, POOLED_ALPHA),
                (class_counts, CLASS_ALPHA),
            )
        )
        return pooled_counts.unionByName(class_counts).withColumn(
            "correction", F.lit(0.0)
        )


def pool_counts(parameters: DataFrame, min_use_cases: int) -> DataFrame:
    """Sum counts by feature and tag across use cases.

    A feature is kept, with all its tags, if at least ``min_use_cases`` use cases share one of them.
    """
    non_prior = parameters.filter(F.col("feature") != features.PRIOR_FEATURE)
    pooled = non_prior.groupBy("feature", "tag").agg(
        F.sum("n").alias("n"), F.count("*").alias("use_cases")
    )
    max_support = F.max("use_cases").over(Window.partitionBy("feature"))
    pooled = pooled.withColumn("use_cases", max_support)
    return pooled.filter(F.col("use_cases") >= min_use_cases).drop("use_cases")


def get_word_vectors(word_vectors: DataFrame, base_model: str) -> DataFrame:
    """Return the first valid ``vector`` for each ``word`` of a language model."""
    is_valid = (
        (F.col("base_model") == base_model)
        & F.col("word").isNotNull()
        & (F.array_size("vector") == VECTOR_LENGTHS[base_model])
        & F.forall("vector", lambda value: F.abs(value) < float("inf"))
    )
    deduplicated = top_n_per_group(
        word_vectors.filter(is_valid), ["word"], ["entry_id"], 1, "place"
    )
    return deduplicated.select("word", "vector")


def cluster_words(words: DataFrame, sample_size: int = 20_000) -> DataFrame:
    """Assign each ``word`` a ``word_class`` using leader clustering.

    Each pass selects leaders from the next ``sample_size`` unassigned words in hash order. The
    executors compare all unassigned words with these leaders, and the words similar to a leader
    form its centroid. Passes repeat until every word is processed, so ``sample_size`` bounds memory
    use rather than the number of classes.

    A word gets the class of the nearest centroid if it meets the similarity threshold, and otherwise
    that of its leader. The remaining words have no class to share counts with and are omitted; no
    two of them are similar.
    """
    if sample_size < 1:
        raise ValueError("sample_size must be at least 1")
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    state = words.select("word", "vector", F.sqrt(squared_norm).alias("norm")).filter(
        "norm > 0"
    )
    initial_values = {
        "is_open": F.lit(True),
        "word_class": F.lit(-1),
        "cosine": F.lit(-1.0),
    }
    state = materialize(state.withColumns(initial_values))
    class_count = 0
    while True:
        sample = (
            state.filter("is_open")
            .orderBy(F.xxhash64("word"), "word")
            .limit(sample_size)
        )
        vectors = sample.select("vector").toArrow()["vector"]
        if not len(vectors):
            return state.filter("word_class >= 0").select("word", "word_class")
        leaders, initial_centroids = _select_leaders(
            _normalize_vectors(vectors.combine_chunks())
        )
        state = _assign_leaders(state, leaders, initial_centroids)
        centroid_leader_ids, centroids = _compute_centroids(state, leaders.shape[1])
        state = state.withColumn("is_open", F.col("is_open") & (F.col("leader") < 0))
        if len(centroids):
            state = _assign_nearest_centroid(
                state, centroid_leader_ids, centroids, class_count
            )
        state = materialize(state.drop("leader", "is_relative"))
        class_count += len(centroids)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    )


def _select_leaders(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select leaders from a sample and estimate their initial centroids from that sample.

    The first remaining word becomes a leader, even if the sample has no similar words. Words similar
    to the leader or its initial centroid are removed, so a cluster's edge does not seed another one.
    """
    leaders, initial_centroids = [], []
    while len(unit_vectors):
        leader = unit_vectors[0].copy()
        unit_vectors = unit_vectors[1:]
        centroid = leader
        is_similar = unit_vectors @ leader >= _SIMILARITY_THRESHOLD
        if is_similar.any():
            vector_sum = leader + unit_vectors[is_similar].sum(axis=0)
            centroid = vector_sum / np.linalg.norm(vector_sum)
            unit_vectors = unit_vectors[
                ~is_similar & (unit_vectors @ centroid < _SIMILARITY_THRESHOLD)
            ]
        leaders.append(leader)
        initial_centroids.append(centroid)
    return np.array(leaders), np.array(initial_centroids)


def _assign_leaders(
    state: DataFrame, leaders: np.ndarray, initial_centroids: np.ndarray
) -> DataFrame:
    """Add ``leader``, the index of each unassigned word's first matching leader, or -1.

    ``is_relative`` marks words similar to the leader itself, not just to its initial centroid.
    """

    @F.arrow_udf("leader int, is_relative boolean")
    def find_leader(vectors: pa.Array, is_unassigned: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(vectors)
        leader_ids = np.full(len(unit_vectors), -1, np.int32)
        is_similar = np.zeros(len(unit_vectors), bool)
        for rows in _iter_blocks(
            np.flatnonzero(is_unassigned.to_numpy(zero_copy_only=False))
        ):
            leader_matches = unit_vectors[rows] @ leaders.T >= _SIMILARITY_THRESHOLD
            matches = leader_matches | (
                unit_vectors[rows] @ initial_centroids.T >= _SIMILARITY_THRESHOLD
            )
            first_match = matches.argmax(axis=1)
            leader_ids[rows] = np.where(matches.any(axis=1), first_match, -1)
            is_similar[rows] = leader_matches[np.arange(len(rows)), first_match]
        return pa.StructArray.from_arrays(
            [leader_ids, is_similar], ["leader", "is_relative"]
        )

    assigned = state.withColumn(
        "followed", find_leader.asNondeterministic()("vector", "is_open")
    )
    return assigned.select(*state.columns, "followed.*")


def _compute_centroids(state: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted IDs and centroids of leaders with at least one other similar word."""
    vector_sum = F.array(
        *(F.sum(F.col("vector")[i] / F.col("norm")) for i in range(dim))
    )
    sums = state.filter("is_relative").groupBy("leader")
    sums = sums.agg(vector_sum.alias("total"), F.count("*").alias("n"))
    clusters = sums.filter("n > 1").toArrow().sort_by("leader")
    centroids = (
        _normalize_vectors(clusters["total"].combine_chunks())
        if len(clusters)
        else np.empty((0, dim))
    )
    return clusters["leader"].to_numpy(), centroids


def _assign_nearest_centroid(
    state: DataFrame,
    centroid_leader_ids: np.ndarray,
    centroids: np.ndarray,
    class_offset: int,
) -> DataFrame:
    """Reassign each word to a new class if that centroid is closer than its current one."""

    @F.arrow_udf("centre int, cosine double")
    def find_nearest_centroid(vectors: pa.Array, leaders: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(vectors)
        leader_ids = leaders.to_numpy()
        centroid_ids = np.where(
            np.isin(leader_ids, centroid_leader_ids),
            np.searchsorted(centroid_leader_ids, leader_ids),
            -1,
        )
        centroid_ids = centroid_ids.astype(np.int32)
        similarities = np.zeros(len(unit_vectors))
        for rows in _iter_blocks(np.arange(len(unit_vectors))):
            similarity_matrix = unit_vectors[rows] @ centroids.T
            is_similar = similarity_matrix.max(axis=1) >= _SIMILARITY_THRESHOLD
            centroid_ids[rows] = np.where(
                is_similar, similarity_matrix.argmax(axis=1), centroid_ids[rows]
            )
            similarities[rows] = similarity_matrix[
                np.arange(len(rows)), centroid_ids[rows]
            ]
        return pa.StructArray.from_arrays(
            [centroid_ids, similarities], ["centre", "cosine"]
        )

    candidate = F.col("offer")
    is_closer = (candidate["centre"] >= 0) & (candidate["cosine"] > F.col("cosine"))
    updates = {
        "is_open": F.col("is_open") & ~is_closer,
        "word_class": F.when(is_closer, candidate["centre"] + class_offset).otherwise(
            F.col("word_class")
        ),
        "cosine": F.when(is_closer, candidate["cosine"]).otherwise(F.col("cosine")),
    }
    with_candidate = state.withColumn(
        "offer", find_nearest_centroid.asNondeterministic()("vector", "leader")
    )
    return with_candidate.withColumns(updates).drop("offer")


def lexicon(word_classes: DataFrame) -> DataFrame:
    """Map each word's feature in every ``template`` to its ``word_class``."""
    slot = features.word_slots(F.array("word"))[0]
    templates = word_classes.withColumn(
        "template", F.explode(F.lit(list(features.WORD_TEMPLATES)))
    )
    return templates.select(
        (slot + F.col("template")).alias("feature"), "word_class", "template"
    )
