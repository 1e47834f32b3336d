"""Approximate nearest neighbour search by inner product, using one-bit quantisation.

For each vector, the index stores the sign bits of its randomly rotated residual from the centroid,
plus three scalars. These give an unbiased estimate of any inner product and an error bound
(Gao and Long, "RaBitQ", 2024). A vector is reranked in full precision only if its upper bound
(estimate plus error bound) reaches the exact scores already computed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.llm import buffers
from sortroom.llm.columns import is_valid_vector
from sortroom.operators.scaling import join_summary, shuffle_partitions, top_n_per_group

_CODES_SCHEMA = (
    "length int, block bigint, id bigint, vector {}, "
    "bits binary, scale double, shift double, error double"
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class OneBitIndex:
    """``codes`` has one row per vector; ``spaces`` has the centroid and block count per length."""

    codes: DataFrame
    spaces: DataFrame
    min_bits: int
    seed: int


def build_index(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_bits: int = 512,
    block_rows: int = 8192,
    seed: int = 0,
) -> OneBitIndex:
    """Build a quantised index. The centroid is the mean of all vectors, without sampling.

    A code has one bit per dimension, but at least ``min_bits``, since the error shrinks with the
    square root of the bit count. Vectors that are null, empty or zero, contain a null or non-finite
    component, or have a null id are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Other columns are ignored.
    """
    vectors = materialize(_prepare_vectors(embeddings, id_column, vector_column))
    components = vectors.select("length", F.posexplode("vector").alias("axis", "value"))
    means = components.groupBy("length", "axis").agg(
        F.avg("value").alias("mean"), F.count("*").alias("n")
    )
    spaces = means.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias("centre"),
        F.ceil(F.max("n") / block_rows).alias("blocks"),
    )
    spaces = materialize(spaces)
    bucketed = join_summary(vectors, spaces.drop("centre"), "length", spread_by="id")
    bucketed = bucketed.select(
        "length", _hash_bucket("blocks").alias("block"), "id", "vector"
    )
    centroids = spaces.select(
        "length", _explode_buckets("blocks").alias("block"), "centre"
    )

    def encode(block: pa.Table, centroid: pa.Table) -> pa.Table:
        return _encode_block(
            block, buffers.vectors_to_matrix(centroid["centre"])[0], min_bits, seed
        )

    schema = _CODES_SCHEMA.format(vectors.schema["vector"].dataType.simpleString())
    codes = _cogroup(bucketed, centroids, "length", "block").applyInArrow(
        encode, schema
    )
    return OneBitIndex(materialize(codes), spaces, min_bits, seed)


def search(
    index: OneBitIndex,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = False,
    confidence: float = 3.0,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all if there are fewer.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double
    precision. Ties go to the smaller id. Queries are filtered and deduplicated as in
    ``build_index``, and are compared only with vectors of the same length. ``confidence`` is the
    error bound in standard deviations: at 3, a borderline neighbour is missed once in 700 times.

    Each task holds one block of the index and about ``block_rows`` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_prepare_vectors(queries, id_column, vector_column))
    batch_counts = queries.groupBy("length").agg(
        F.ceil(F.count("*") / block_rows).alias("batches")
    )
    spaces = materialize(index.spaces.join(batch_counts, "length"))
    query_tiles = join_summary(queries, spaces.drop("centre"), "length", spread_by="id")
    query_tiles = query_tiles.withColumn("batch", _hash_bucket("batches"))
    # Pass the centroid to each tile as an extra query row with a null id.
    query_tiles = query_tiles.unionByName(
        spaces.withColumn("batch", _explode_buckets("batches")), True
    )
    query_tiles = query_tiles.withColumn("block", _explode_buckets("blocks")).drop(
        "blocks", "batches"
    )
    codes = join_summary(
        index.codes, spaces.select("length", "batches"), "length", spread_by="id"
    )
    codes = codes.withColumn("batch", _explode_buckets("batches")).drop("batches")
    min_bits, seed = index.min_bits, index.seed

    def search_tile(block: pa.Table, batch: pa.Table) -> pa.Table:
        centroid = buffers.vectors_to_matrix(batch["centre"].drop_null())[0]
        rotation = random_rotation(len(centroid), min_bits, seed)
        batch = batch.select(["id", "vector"]).drop_null()
        return _search_block(
            block, batch, centroid, rotation, k, confidence, skip_own_id
        )

    candidates = _cogroup(codes, query_tiles, "length", "block", "batch").applyInArrow(
        search_tile, _RESULT_SCHEMA
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def random_rotation(dim: int, min_bits: int, seed: int) -> np.ndarray:
    """Return orthonormal rows that apply a uniformly random rotation to zero-padded vectors."""
    num_bits = -(-max(dim, min_bits) // 8) * 8
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((num_bits, dim)))
    return (q * np.sign(np.diag(r))).T


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    df = df.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))
    return (
        df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )


def _hash_bucket(count_column: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count_column))


def _explode_buckets(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _cogroup(left: DataFrame, right: DataFrame, *keys: str):
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
    left, right = (df.toDF(*df.columns) for df in (left, right))
    # Blocks are compute-heavy for their size, so AQE must not coalesce the partitions.
    left, right = (
        df.repartition(shuffle_partitions(df), *keys) for df in (left, right)
    )
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _encode_block(
    block: pa.Table, centroid: np.ndarray, min_bits: int, seed: int
) -> pa.Table:
    """Append the one-bit code and its correction factors to each vector.

    With q' the rotated residual of a query q from the centroid c, and signs of +/-1,
    dot(q, x) = dot(q, c) + shift + scale * dot(signs, q'),
    with a standard error of at most error * |q'|.
    """
    rotation = random_rotation(len(centroid), min_bits, seed)
    residuals = (
        buffers.flatten_lists(block["vector"])[0].reshape(-1, len(centroid)) - centroid
    )
    rotated = residuals @ rotation
    num_bits = rotation.shape[1]
    squared_norms = (residuals * residuals).sum(axis=1)
    scales = squared_norms / np.maximum(
        np.abs(rotated).sum(axis=1), np.finfo(float).tiny
    )
    packed = np.packbits(rotated > 0, axis=1).ravel()
    code_columns = {
        "bits": buffers.unflatten_strings(
            packed, np.arange(len(block) + 1) * num_bits // 8
        ).cast(pa.binary()),
        "scale": scales,
        "shift": residuals @ centroid,
        "error": np.sqrt(
            np.maximum(num_bits * scales**2 - squared_norms, 0) / (num_bits - 1)
        ),
    }
    return pa.table(dict(zip(block.column_names, block.columns)) | code_columns)


def _search_block(
    block: pa.Table,
    batch: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
    skip_own_id: bool,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block):
        ids, scales, shifts, errors = (
            block[name].to_numpy() for name in ("id", "scale", "shift", "error")
        )
        packed, _ = buffers.flatten_strings(block["bits"].combine_chunks())
        signs = np.unpackbits(packed).reshape(len(block), -1).astype(np.float32) * 2 - 1
        vectors = buffers.vectors_to_matrix(block["vector"])
        for chunk in filter(len, batch.to_batches(_QUERY_BATCH_SIZE)):
            query_ids = chunk["id"].to_numpy()
            queries = buffers.vectors_to_matrix(chunk["vector"])
            distances = np.linalg.norm(queries - centroid, axis=1, keepdims=True)
            directions = (queries - centroid) / np.maximum(
                distances, np.finfo(float).tiny
            )
            sign_products = (directions @ rotation).astype(np.float32) @ signs.T
            estimates = (
                distances * scales * sign_products
                + shifts
                + (queries @ centroid)[:, None]
            )
            upper_bounds = (
                estimates + confidence * distances * errors + 1e-6 * np.abs(estimates)
            )
            is_allowed = (query_ids[:, None] != ids) | (not skip_own_id)
            rows, columns, scores = _rerank(
                queries, vectors, estimates, upper_bounds, is_allowed, k
            )
            order = np.lexsort((ids[columns], -scores, rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            results.append((query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    upper_bounds: np.ndarray,
    is_allowed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return exact scores for all pairs that may be in a query's top k, ordered by query.

    The highest estimates are scored first. Their k-th best score is the pruning threshold.
    """
    shortlist_size = min(2 * k + 1, len(vectors))
    rows = np.repeat(np.arange(len(queries)), shortlist_size)
    columns = np.argpartition(estimates, -shortlist_size, axis=1)[
        :, -shortlist_size:
    ].ravel()
    scores = buffers.paired_dot_products(queries, vectors, rows, columns)
    scores = np.where(is_allowed[rows, columns], scores, -np.inf)
    thresholds = np.sort(scores.reshape(-1, shortlist_size), axis=1)[
        :, max(0, shortlist_size - k)
    ]
    is_candidate = upper_bounds >= thresholds[:, None]
    is_candidate[rows, columns] = True
    rows, columns = np.nonzero(is_candidate & is_allowed)
    scores = buffers.paired_dot_products(queries, vectors, rows, columns)
    meets_threshold = scores >= thresholds[rows]
    return rows[meets_threshold], columns[meets_threshold], scores[meets_threshold]
