"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.operators.scaling import join_lookup

_EDGE_SCHEMA = "a bigint, b bigint"


def connected_components(
    links: DataFrame, edges_per_partition: int = 1 << 20
) -> DataFrame:
    """Compute the connected components of the graph with edges between ids ``a`` and ``b``.

    Returns each ``id`` with its ``component``, the smallest reachable id. Root ids are omitted.

    Two steps alternate until the edges form disjoint stars. Each partition reduces its edges to
    stars, and then every edge is redirected to the smallest neighbour of its smaller endpoint. As
    in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), long chains halve in
    each iteration and the number of edges never grows.
    """
    stars_df = materialize(
        links.select("a", "b").mapInArrow(_star_edges_per_batch, _EDGE_SCHEMA)
    )
    while num_edges := stars_df.count():
        num_partitions = -(-num_edges // edges_per_partition)
        shuffled_df = stars_df.repartitionById(
            num_partitions, F.pmod(F.hash("a"), F.lit(num_partitions))
        )
        stars_df = materialize(
            shuffled_df.mapInArrow(_star_edges_per_partition, _EDGE_SCHEMA)
        )
        if num_partitions == 1 or _are_disjoint(stars_df):
            break
        min_neighbour_df = stars_df.groupBy(F.col("a").alias("b")).agg(
            F.min("b").alias("lowest")
        )
        redirected_df = join_lookup(
            stars_df, min_neighbour_df, "b", "left", spread_by="a"
        )
        redirected_df = redirected_df.select("a", F.coalesce("lowest", "b").alias("b"))
        stars_df = materialize(
            redirected_df.mapInArrow(_star_edges_per_batch, _EDGE_SCHEMA)
        )
    return stars_df.select(F.col("a").alias("id"), F.col("b").alias("component"))


def with_components(
    df: DataFrame, components_df: DataFrame, id_col: str, spread_by: str
) -> DataFrame:
    """Add the ``component`` of each id in ``id_col``, using a join that tolerates hot keys."""
    joined_df = join_lookup(
        df,
        components_df.withColumnRenamed("id", id_col),
        id_col,
        "left",
        spread_by=spread_by,
    )
    return joined_df.withColumn("component", F.coalesce("component", id_col))


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Check that no leaf node appears in more than one edge."""
    endpoints_df = stars_df.select(
        F.posexplode(F.array("b", "a")).alias("is_leaf", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_leaf = 1 AND links > 1").isEmpty()


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place on ``roots``, which maps each node to its smallest reachable node."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _to_star_edges(links: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Reduce the edges to a minimal set that links each id to the smallest id in its component."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    ids, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    union_edges(roots, *np.split(node_indices, 2))
    is_leaf = roots != np.arange(len(ids))
    return pa.record_batch({"a": ids[is_leaf], "b": ids[roots[is_leaf]]})


def _star_edges_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to at most one edge per ``a``, so hub nodes cannot skew the shuffle."""
    return map(_to_star_edges, batches)


def _star_edges_per_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield _to_star_edges(pa.Table.from_batches(all_batches))
