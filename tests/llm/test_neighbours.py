"""Tests for nearest-neighbour search with 1-bit quantization against brute force."""

import numpy as np
import pytest

from sortroom.llm.neighbours import build_index, random_rotation, search
from tests.llm.corpus import create_corpus_df
from tests.support import group_by_key, rows, values


def compute_recall(result_rows, vectors, k):
    """Validate ranks and scores, then return the mean recall@k across queries."""
    recalls = []
    for query_id, neighbours in group_by_key(result_rows, "query_id").items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        neighbours.sort(key=lambda row: (-row["score"], row["vec_id"]))
        ids = [row["vec_id"] for row in neighbours]
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert [row["score"] for row in neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        recalls.append(np.mean(scores[ids] >= np.sort(scores)[-k]))
    return np.mean(recalls)


def test_recall_on_vectors_with_varying_norms_and_nonzero_mean(large_scale_spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((3_000, 48)) * rng.uniform(0.5, 2, (3_000, 1)) + 1.5
    vectors = vectors.astype(np.float32).astype(np.float64)
    embeddings_df = create_corpus_df(
        large_scale_spark, "embeddings", list(enumerate(vectors.tolist()))
    )
    index = build_index(embeddings_df, block_rows=1_000)
    result_rows = rows(
        search(
            index,
            embeddings_df.filter("vec_id % 20 = 0"),
            10,
            skip_own_id=True,
            block_rows=80,
        )
    )
    assert (
        len(result_rows) == 150 * 10
        and compute_recall(result_rows, vectors, 10) >= 0.99
    )

    codes = rows(index.codes.orderBy("id"))
    centroid = vectors.mean(axis=0)
    signs = (
        np.unpackbits(np.array([list(row["bits"]) for row in codes], np.uint8), axis=1)
        * 2.0
        - 1
    )
    scale, shift, error = (
        np.array([row[n] for row in codes]) for n in ("scale", "shift", "error")
    )
    rotated_query = (vectors[0] - centroid) @ random_rotation(
        48, index.min_bits, index.seed
    )
    estimates = vectors[0] @ centroid + shift + scale * (signs @ rotated_query)
    z_scores = (estimates - vectors @ vectors[0]) / (
        error * np.linalg.norm(rotated_query)
    )
    assert abs(z_scores.mean()) < 0.1 and 0.8 < z_scores.std() < 1.1


def test_handles_ties_few_candidates_and_edge_case_rows(spark):
    input_rows = [(i, [1.0, 0.0]) for i in (9, 4, 7, 2, 2)] + [
        (3, [-1.0, 0.5]),
        (None, [5.0, 5.0]),
    ]
    input_rows += [
        (20, None),
        (21, []),
        (22, [0.0, 0.0]),
        (23, [float("nan"), 1.0]),
        (24, [9.0, None]),
    ]
    input_rows += [(30, [1.0, 2.0, 3.0]), (31, [1.0, 2.0, 3.0]), (40, [2.0])]
    embeddings_df = create_corpus_df(spark, "embeddings", input_rows)
    queries_df = embeddings_df.filter(
        "vec_id IS NULL OR vec_id = 4 OR vec_id BETWEEN 20 AND 30 OR vec_id = 40"
    )
    result_df = search(
        build_index(embeddings_df, block_rows=1),
        queries_df,
        2,
        skip_own_id=True,
        block_rows=1,
    )
    assert values(result_df, "query_id", "rank", "vec_id", "score") == [
        (4, 1, 2, 1.0),
        (4, 2, 7, 1.0),
        (30, 1, 31, 14.0),
    ]
