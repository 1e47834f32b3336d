"""Exact detection of near-duplicate embeddings, using tiled int8 dot products with error bounds.

Each unit vector u is quantised to U, a scaled int8 code, with a measured error e = |u - U|. By the
Cauchy-Schwarz inequality, |dot(u, v) - dot(U, V)| <= e_u + e_v + e_u e_v. The integer products
therefore classify nearly all pairs, and only those whose bounds straddle the threshold are
recomputed in double precision. There are no false negatives or false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.llm import buffers
from sortroom.llm.columns import fingerprint, is_valid_vector
from sortroom.llm.components import connected_components, union_edges, with_components
from sortroom.operators.scaling import join_lookup, join_summary, shuffle_partitions

_SLAB_ROWS = 512
# Well above the floating-point rounding error of the estimates and bounds.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scales`` times int8 ``codes``, with their L2 ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    block_rows: int = 8192,
) -> DataFrame:
    """Cluster the vectors within each group whose cosine similarity is at least ``threshold``.

    Returns one row per id, with ``n_links`` (the number of direct matches), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that is its own id). Other columns
    are ignored. A vector has no matches if it is null, empty or zero, contains a null or non-finite
    element, or has a null id or group. Vectors of different lengths never match. Rows are
    deduplicated by id, keeping the greatest (group, vector) pair.

    Exact duplicates are merged first. Each group, however large, is then split into blocks of about
    ``block_rows``. A task holds two blocks at a time and emits one row per vector, not per pair.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    vectors_df = materialize(
        _prepare_vectors(embeddings_df, id_column, vector_column, group_column)
    )
    deduped_df = (
        vectors_df.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("group").alias("group"),
            F.first("vector").alias("vector"),
        )
    )
    deduped_df = materialize(deduped_df)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold)

    tiles_df = _replicate_to_tiles(deduped_df, block_rows)
    tiles_df = tiles_df.repartition(
        shuffle_partitions(tiles_df), "group", "low", "high"
    )
    edges_df = tiles_df.groupBy("group", "low", "high").applyInArrow(
        find_edges, "a long, b long, n long"
    )
    edges_df = materialize(edges_df)
    summary_df = deduped_df.select("key", F.col("id").alias("a"), "copies").join(
        edges_df.groupBy("a").agg(F.sum("n").alias("n")), "a", "left"
    )
    summary_df = with_components(
        summary_df, connected_components(edges_df), "a", spread_by="a"
    )
    joined_df = join_lookup(
        vectors_df.select("id", "key"), summary_df, "key", "left", spread_by="id"
    )
    component = F.coalesce("component", "id")
    return joined_df.select(
        F.col("id").alias(id_column),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("n", F.lit(0))).alias(
            "n_links"
        ),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _prepare_vectors(
    embeddings_df: DataFrame,
    id_column: str,
    vector_column: str,
    group_column: str | None,
) -> DataFrame:
    """Deduplicate by id and add a ``key``, equal for exact duplicates and null for invalid rows."""
    label = F.col(group_column) if group_column else F.lit(0)
    item = F.struct(label.alias("label"), F.col(vector_column).alias("vector"))
    df = embeddings_df.select(
        F.col(id_column).cast("long").alias("id"), item.alias("item")
    )
    df = df.groupBy("id").agg(F.max("item").alias("item")).select("id", "item.*")
    is_valid = F.expr("id IS NOT NULL AND label IS NOT NULL") & is_valid_vector(
        F.col("vector")
    )
    return df.select(
        "id",
        "vector",
        F.struct("label", F.size("vector").alias("length")).alias("group"),
        F.when(is_valid, fingerprint("label", "vector")).alias("key"),
    )


def _replicate_to_tiles(deduped_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every block pair (low, high) that includes its own block."""
    block_counts_df = deduped_df.groupBy("group").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    replicated_df = join_summary(
        deduped_df.drop("key"), block_counts_df, "group", spread_by="id"
    ).select(
        "*",
        F.pmod(F.xxhash64("id"), F.col("blocks")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    block_pair = F.least("own", "other").alias("low"), F.greatest("own", "other").alias(
        "high"
    )
    return replicated_df.select("group", *block_pair, "own", "id", "copies", "vector")


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise unit vectors to int8 with per-vector scales, and measure the quantisation error."""
    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, scales, np.linalg.norm(vectors - codes * scales[:, None], axis=1)
    )


def cosine_bounds(
    quantised: QuantisedVectors, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the cosine similarity of each (row, column) pair."""
    codes, scales, errors = quantised
    # BLAS has no int8 matmul. Floats represent these integer sums exactly if they fit the mantissa.
    dtype = np.float32 if codes.shape[1] * 127**2 < 1 << 24 else np.float64
    products = codes[rows].astype(dtype) @ codes[columns].astype(dtype).T
    estimates = products * np.outer(scales[rows], scales[columns])
    margins = np.outer(1 + errors[rows], 1 + errors[columns]) - (
        1 - _ROUNDING_TOLERANCE
    )
    return estimates - margins, estimates + margins


def _find_similar_pairs(
    vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of matching (row, column) pairs, or pairs of rows if ``columns`` is None."""
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    quantised = quantise(vectors / norms[:, None])
    for start in range(0, len(rows), _SLAB_ROWS):
        chunk_rows = rows[start : start + _SLAB_ROWS]
        chunk_columns = rows[start:] if columns is None else columns
        lower, upper = cosine_bounds(quantised, chunk_rows, chunk_columns)
        is_candidate = upper >= threshold
        idx = np.nonzero(np.triu(is_candidate, 1) if columns is None else is_candidate)
        left = chunk_rows[idx[0]]
        right = chunk_columns[idx[1]]
        is_match = lower[idx] >= threshold
        u, v = left[~is_match], right[~is_match]
        cosines = buffers.paired_dot_products(vectors, vectors, u, v) / (
            norms[u] * norms[v]
        )
        is_match[~is_match] = cosines >= threshold
        yield left[is_match], right[is_match]


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector ``a`` with its root ``b`` and match count ``n`` in the tile."""
    ids, copies, block_ids, low, high = (
        tile[name].to_numpy() for name in ("id", "copies", "own", "low", "high")
    )
    columns = None if low[0] == high[0] else np.flatnonzero(block_ids == high)
    vectors = buffers.vectors_to_matrix(tile["vector"])
    roots = np.arange(len(ids))
    match_counts = np.zeros(len(ids), np.int64)
    for left, right in _find_similar_pairs(
        vectors, np.flatnonzero(block_ids == low), columns, threshold
    ):
        union_edges(roots, left, right)
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
    return pa.table({"a": ids, "b": ids[roots], "n": match_counts}).filter(
        match_counts > 0
    )
