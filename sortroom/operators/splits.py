"""Deterministic train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.operators.scaling import join_summary, with_running_total

NUM_FOLDS = 5
HELD_OUT_FOLD = 3
SPLIT_SEED = 3


def fold_index() -> Column:
    """Return an example's fold, derived from its id so that it is stable as the table grows."""
    return F.pmod("example_id", F.lit(NUM_FOLDS)).cast("int")


def is_held_out() -> Column:
    """Check whether an example is in the held-out test fold."""
    return fold_index() == HELD_OUT_FOLD


def holdout_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the examples into training and held-out sets."""
    return examples.filter(~is_held_out()), examples.filter(is_held_out())


def random_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Mark exactly a fifth of each application's rows, rounded up, as ``is_test``.

    Rows are ordered by a seeded hash of their id. Only the ids are ranked, to find the last test
    row of each application; the full rows are then compared with that cutoff.
    """
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), "example_id").alias("hash"), "example_id"
    )
    hashed_ids = df.select("application_id", sort_key.alias("draw"))
    test_size = F.call_function("div", F.col("total") + NUM_FOLDS - 1, F.lit(NUM_FOLDS))
    cutoffs = (
        with_running_total(hashed_ids, ["application_id"], ["draw"], F.lit(1))
        .filter(F.col("total_before") + 1 == test_size)
        .select(
            "application_id",
            F.col("total").alias("application_rows"),
            test_size.alias("test_rows"),
            F.col("draw").alias("cut"),
        )
    )
    joined = join_summary(df, cutoffs, "application_id", spread_by="example_id")
    return joined.withColumn("is_test", sort_key <= F.col("cut")).drop("cut")
