"""Hyperparameter grid search that selects the lowest-loss tagger for each use case.

``alpha`` smooths the counts. ``dropout`` is the probability that a feature occurrence is excluded
from them. Each occurrence gets one pseudorandom value that is shared by all dropout rates, so the
whole grid needs one pass over the texts for counting and one more for scoring.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.features import PRIOR_FEATURE
from sortroom.operators import block_math, tagger
from sortroom.operators.scaling import join_summary
from sortroom.operators.tagger import Taggers

# Hyperparameter grid. The learning rate is only recorded with the results, since count-based
# training has no gradient steps.
LEARN_RATE = 0.001
ALPHAS = tuple(0.001 + 0.01 * step for step in range(10))
DROPOUTS = tuple(0.10 + 0.05 * step for step in range(16))
GRID_SCHEMA = """
    use_case_id bigint, grid_index int, learn_rate double, alpha double, dropout double,
    loss double, is_best boolean
"""


def _dropout_counts(documents: DataFrame, seed: int) -> DataFrame:
    """Count each parameter's occurrences retained at each dropout rate, as the array ``kept``."""
    random_value = (
        F.xxhash64(F.lit(seed), "example_id", "token_pos", "feature") / 2.0**64 + 0.5
    )
    is_prior = F.col("feature") == PRIOR_FEATURE
    return (
        tagger.feature_occurrences(documents)
        .withColumn("draw", F.when(is_prior, 1.0).otherwise(random_value))
        .groupBy(*tagger.PARAMETER_KEY)
        .agg(
            F.array(*(F.count_if(F.col("draw") >= rate) for rate in DROPOUTS)).alias(
                "kept"
            )
        )
    )


def _grid_losses(documents: DataFrame, candidates: Taggers) -> DataFrame:
    loss_fn = partial(block_math.grid_losses, alphas=ALPHAS)
    grid_size = len(ALPHAS) * len(DROPOUTS)
    block_losses = tagger.apply_to_blocks(
        documents,
        candidates,
        loss_fn,
        tagger.LOSSES_SCHEMA,
        grid_size,
        spans=F.col("entities"),
    )
    return tagger.mean_losses(block_losses).withColumnRenamed("setting", "grid_index")


def _dropout_index() -> Column:
    return F.col("grid_index") % len(DROPOUTS)


def _ranked_grid(profiles: DataFrame, losses: DataFrame) -> DataFrame:
    """Rank each use case's grid points by loss. A use case without tokens has zero loss."""
    alphas = F.lit([alpha for alpha in ALPHAS for _ in DROPOUTS])
    grid_points = profiles.select(
        "use_case_id", F.posexplode(alphas).alias("grid_index", "alpha")
    )
    min_losses = losses.groupBy("use_case_id", "grid_index").agg(
        F.min(F.struct("loss", "iteration")).alias("lowest")
    )
    rank = F.row_number().over(
        Window.partitionBy("use_case_id").orderBy("loss", "grid_index")
    )
    return (
        grid_points.join(min_losses, ["use_case_id", "grid_index"], "left")
        .select(
            "use_case_id",
            "grid_index",
            F.lit(LEARN_RATE).alias("learn_rate"),
            "alpha",
            F.lit(list(DROPOUTS))[_dropout_index()].alias("dropout"),
            "lowest.*",
        )
        .fillna(0, ["loss", "iteration"])
        .withColumn("is_best", rank == 1)
    )


def run_grid_search(
    documents: DataFrame, iterations: int = 1
) -> tuple[DataFrame, Taggers]:
    """Return the grid with each point's loss and ``is_best``, and the taggers for the best points.

    Each iteration uses a different dropout seed; each grid point reports its minimum loss.
    """
    if iterations < 1:
        raise ValueError("a sweep needs at least one iteration")
    profiles = tagger.build_profiles(documents)
    counts, losses = [], []
    for iteration in range(iterations):
        iteration_counts = materialize(_dropout_counts(documents, iteration))
        iteration_losses = _grid_losses(documents, Taggers(profiles, iteration_counts))
        counts.append(iteration_counts.withColumn("iteration", F.lit(iteration)))
        losses.append(iteration_losses.withColumn("iteration", F.lit(iteration)))
    counts, losses = (
        reduce(lambda a, b: a.unionByName(b), dfs) for dfs in (counts, losses)
    )
    grid = materialize(_ranked_grid(profiles, losses))
    best_points = grid.filter("is_best").select(
        "use_case_id", "iteration", "grid_index", "alpha"
    )
    parameters = (
        join_summary(
            counts, best_points, ["use_case_id", "iteration"], spread_by="feature"
        )
        .select(
            *tagger.PARAMETER_KEY, F.col("kept")[_dropout_index()].alias("n"), "alpha"
        )
        .withColumn("correction", F.lit(0.0))
        .filter(F.col("n") > 0)
    )
    return grid.drop("iteration"), Taggers(profiles, parameters)
