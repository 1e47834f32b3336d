"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending frequency, two sufficiently similar sets must share a shingle in
their prefixes. If both prefixes are extended by m - 1, they share m (Wang, Li and Feng, "Can We
Beat the Prefix Filtering?", 2012). Each document uses the m with the lowest estimated cost, and a
candidate pair is verified only if its prefix overlap reaches the smaller of its two m values.

Clusters of near-duplicates are not expanded into all pairs. The documents in each posting list are
first compared with a few top-ranked ones (the leaders). Remaining candidates are verified only if
they could still merge two connected components, so the components match those of the full join.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.llm.columns import unique_column_name, sanitize_text
from sortroom.llm.components import connected_components, with_components
from sortroom.llm.shingle_sets import build_shingle_sets, token_frequency
from sortroom.operators.scaling import join_lookup, top_n_per_group, with_computed

_POSTING_ROWS_PER_TASK = 1024


class JaccardJoinResult(NamedTuple):
    """Result of ``jaccard_join``.

    ``documents`` has one row per id: ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``set_id`` (the smallest id with an identical shingle set). ``links``
    has verified edges between set ids ``a`` < ``b`` with their ``jaccard`` similarity, enough to
    connect every component.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    max_matches: int = 16,
    leaders: Sequence[int] = (2,),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> JaccardJoinResult:
    """Link documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``.

    Text is split on ASCII whitespace, with only A to Z lowercased. A text shorter than ``width``
    words is one shingle. Shingles are compared by hash, and the threshold uses exact arithmetic.
    ``leaders`` gives the number of leader documents in each preliminary round. It affects cost but
    not the components; if it is empty, ``links`` contains every similar pair of distinct sets.

    A null or blank text has no shingles and is never linked. Null ids and ids with conflicting
    shingle sets are not linked either, and report their largest set size. Duplicate rows count
    once, and other columns are ignored.
    """
    if width < 1 or max_matches < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and max_matches must be at least 1, and 0 < threshold <= 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    members, distinct_sets, shared_sets = build_shingle_sets(texts, width)
    sets = materialize(_with_prefixes(shared_sets, min_jaccard, max_matches))
    edges, components = _find_edges_and_components(sets, min_jaccard, leaders)
    duplicate_sets = distinct_sets.filter("copies > 1").select(
        "digest", F.col("id").alias("set_id")
    )
    members = join_lookup(members, duplicate_sets, "digest", "left", spread_by="id")
    members = members.withColumn("set_id", F.coalesce("set_id", "id"))
    members = with_components(members, components, "set_id", spread_by="id").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        "set_id",
    )
    return JaccardJoinResult(members, edges)


def drop_near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the rows with each component's smallest id. ``options`` are passed to ``jaccard_join``."""
    labelled = jaccard_join(documents, id_column=id_column, **options).documents
    join_key = unique_column_name(documents, "_duplicate")
    duplicate_ids = (
        labelled.filter(F.col(id_column) != F.col("component_id"))
        .select(id_column)
        .toDF(join_key)
    )
    return documents.join(
        materialize(duplicate_ids), F.col(id_column) == F.col(join_key), "anti"
    )


def _with_prefixes(
    sets: DataFrame, min_jaccard: Fraction, max_matches: int
) -> DataFrame:
    """Add prefix parameters, dropping sets with too few shared shingles to meet the threshold.

    A similar set must contain one of the first ``base`` sorted ``tokens``, and ``matches`` of the
    first ``base + matches - 1``. Unshared shingles are omitted but would sort before all of these.
    """
    min_overlap = F.expr(
        f"(size * {min_jaccard.numerator} - 1) DIV {min_jaccard.denominator} + 1"
    )
    sets = sets.withColumn(
        "base", (F.size("tokens") - min_overlap + 1).cast("int")
    ).filter("base > 0")
    longest_prefix = F.slice("tokens", 1, F.col("base") + (max_matches - 1))
    sets = with_computed(
        sets, partners=F.transform(longest_prefix, lambda t: token_frequency(t) - 1)
    )

    def estimate_cost(matches: Column) -> Column:
        # Each candidate accounts for ``matches`` prefix postings and costs one pass over the set.
        prefix = F.slice("partners", 1, F.col("base") + matches - 1)
        posting_count = F.aggregate(prefix, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(
            posting_count + posting_count / matches * F.col("size"),
            matches.alias("matches"),
        )

    match_counts = F.sequence(F.lit(1), F.size("partners") - F.col("base") + 1)
    cheapest = F.array_min(F.transform(match_counts, estimate_cost))
    return sets.withColumn("matches", cheapest["matches"]).drop("partners")


def _find_edges_and_components(
    sets: DataFrame, min_jaccard: Fraction, leaders: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the verified edges and their connected components."""
    prefix_tokens = sets.select(
        "id",
        "size",
        F.size("tokens").alias("shared"),
        F.posexplode(F.slice("tokens", 1, F.col("base"))).alias("at", "token"),
    )
    # Positional filter: at the first token two sets share, ``rest`` bounds their overlap.
    max_overlap = (F.col("shared") - F.col("at")).cast("long").alias("rest")
    postings = materialize(prefix_tokens.select("token", "id", "size", max_overlap))
    labelled = postings.withColumn("component", F.col("id"))
    edges = None
    leaders_checked = 0
    for leader_count in (*leaders, None):
        if leader_count is None:
            posting_pairs = _join_across_components(
                labelled, shortest=leaders_checked + 2
            )
        else:
            posting_pairs = _join_leaders(labelled, min_jaccard, leader_count)
            leaders_checked = max(leaders_checked, leader_count)
        new_edges = materialize(
            _verify_candidates(
                _generate_candidates(posting_pairs, min_jaccard), sets, min_jaccard
            )
        )
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        components = connected_components(edges)
        labelled = with_components(postings, components, "id", spread_by="token")
    return edges, components


def _other_side_struct() -> Column:
    return F.struct("id", "size", "rest", "component").alias("other")


def _join_leaders(
    postings: DataFrame, min_jaccard: Fraction, leader_count: int
) -> DataFrame:
    """Join each posting to its token's leaders: those with the most positional filter slack."""
    slack = (min_jaccard.numerator + min_jaccard.denominator) * F.col(
        "rest"
    ) - min_jaccard.numerator * F.col("size")
    leader_postings = top_n_per_group(
        postings, ["token"], [slack.desc(), "id"], leader_count, "rank"
    )
    return join_lookup(
        postings,
        leader_postings.select("token", _other_side_struct()),
        "token",
        spread_by="id",
    )


def _join_across_components(postings: DataFrame, shortest: int) -> DataFrame:
    """Join each posting to the same token's postings outside that token's largest component.

    Posting lists shorter than ``shortest`` have already been fully compared and are skipped. Long
    lists are salted to spread them across tasks.
    """
    component_counts = postings.groupBy("token", "component").count()
    token_stats = component_counts.groupBy("token").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.sum("count").alias("length"),
        F.count("*").alias("components"),
    )
    multi_component = token_stats.filter(
        (F.col("components") > 1) & (F.col("length") >= shortest)
    )
    multi_component = materialize(
        join_lookup(postings, multi_component, "token", spread_by="id")
    )
    salt_count = F.ceil(F.col("length") / _POSTING_ROWS_PER_TASK)
    outside_largest = multi_component.filter("component != largest").select(
        "token",
        F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("slice"),
        _other_side_struct(),
    )
    salted = multi_component.withColumn("slice", F.pmod(F.xxhash64("id"), salt_count))
    return salted.join(outside_largest, ["token", "slice"])


def _generate_candidates(posting_pairs: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return distinct pairs of sets from different components that pass the positional filter.

    ``a`` is the potentially skewed side.
    """
    passes_filter = _meets_threshold(
        F.least("rest", "other.rest"), F.col("size") + F.col("other.size"), min_jaccard
    )
    pairs = posting_pairs.filter(
        (F.col("component") != F.col("other.component")) & passes_filter
    )
    ordered_ids = F.least("id", "other.id").alias("low"), F.greatest(
        "id", "other.id"
    ).alias("high")
    distinct_pairs = pairs.groupBy(*ordered_ids).agg(F.min("other.id").alias("a"))
    return distinct_pairs.selectExpr("a", "if(a = low, high, low) AS b")


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold.

    Full sets are shuffled only with pairs that have enough prefix matches. Both sides of each join
    are plain shuffles, so adaptive query execution can split a leader's skewed partition.
    """
    prefix = F.slice("tokens", 1, F.col("base") + F.col("matches") - 1)
    prefixes = sets.select(
        F.col("id").alias("a"),
        prefix.alias("prefix_a"),
        F.col("matches").alias("matches_a"),
    )
    probes = candidates.join(prefixes, "a").join(sets.withColumnRenamed("id", "b"), "b")
    has_matches = F.size(F.array_intersect("prefix_a", prefix)) >= F.least(
        "matches_a", "matches"
    )
    filtered = probes.filter(has_matches).select(
        "a", "b", F.col("size").alias("size_b"), F.col("tokens").alias("tokens_b")
    )
    pairs = filtered.join(sets.select(F.col("id").alias("a"), "size", "tokens"), "a")
    pairs = with_computed(
        pairs, overlap=F.size(F.array_intersect("tokens", "tokens_b")).cast("long")
    )
    overlap = F.col("overlap")
    total_size = F.col("size") + F.col("size_b")
    similar_pairs = pairs.filter(_meets_threshold(overlap, total_size, min_jaccard))
    ordered_ids = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return similar_pairs.select(
        *ordered_ids, (overlap / (total_size - overlap)).alias("jaccard")
    )


def _meets_threshold(
    overlap: Column, total_size: Column, min_jaccard: Fraction
) -> Column:
    return (
        overlap * min_jaccard.denominator
        >= (total_size - overlap) * min_jaccard.numerator
    )
