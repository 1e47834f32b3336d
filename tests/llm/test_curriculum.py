"""Test mix targets against iterative budget allocation and positions against numerical integration."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sortroom.llm.curriculum import (
    apply_training_order,
    plan_mix,
    warm_up_schedule,
    with_steps,
)
from tests.llm.corpus import create_corpus_df
from tests.support import assert_same_rows, group_by_key, rows, values

SCHEDULE_POINTS = {
    "rising": [(0.0, 0.0), (1.0, 4.0)],
    "late": [(0.5, 0.0), (0.5, 3.0)],
    "valley": [(0.2, 2.0), (0.4, 0.0), (0.6, 0.0), (0.9, 1.0)],
    "scarce": [(0.3, 5.0)],
    None: [(0.0, 1.0), (1.0, 0.0)],
}
PROGRESS_GRID = np.linspace(0, 1, 200_001)


def create_schedule_df(spark, points=SCHEDULE_POINTS):
    input_rows = [
        (source, *point)
        for source, source_points in points.items()
        for point in source_points
    ]
    return spark.createDataFrame(
        input_rows, "source string, progress double, weight double"
    )


def allocate_budget(budget, weights, caps):
    targets = {}
    while remaining := weights.keys() - targets.keys():
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: caps[source]
            for source in remaining
            if scale * weights[source] > caps[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def test_targets_and_positions_follow_the_schedule(spark, large_scale_spark):
    rng = random.Random(11)
    sources = rng.choices(
        [*SCHEDULE_POINTS, "unscheduled"], [40, 8, 20, 1, 20, 5], k=1_500
    )
    input_rows = [
        (i, "word " * rng.randrange(30), None, source)
        for i, source in enumerate(sources)
    ]
    plan = rows(
        plan_mix(
            create_corpus_df(large_scale_spark, "documents", input_rows),
            create_schedule_df(large_scale_spark),
            max_epochs=2.5,
        )
    )
    by_source = group_by_key(plan, "source")
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    cum_weights = {
        s: np.cumsum(np.interp(PROGRESS_GRID, *zip(*points))) / len(PROGRESS_GRID)
        for s, points in SCHEDULE_POINTS.items()
    }
    caps = {source: 2.5 * size for source, size in sizes.items()}
    targets = allocate_budget(
        sum(sizes.values()), {s: curve[-1] for s, curve in cum_weights.items()}, caps
    )
    assert targets["scarce"] == caps["scarce"] and targets["late"] == caps["late"]
    assert {(row["target"], row["taken"]) for row in by_source.pop("unscheduled")} == {
        (0, 0)
    }
    for source, source_rows in by_source.items():
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(targets[source], 1e-4),
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= 15
        )
        assert all(
            row["taken"] == row["size"] * len(row["positions"]) <= 3 * row["size"]
            for row in source_rows
        )
        positions, word_counts = np.array(
            sorted((p, row["size"]) for row in source_rows for p in row["positions"])
        ).T
        expected = (
            np.interp(positions, PROGRESS_GRID, cum_weights[source])
            / cum_weights[source][-1]
            * targets[source]
        )
        assert expected == pytest.approx(
            np.cumsum(word_counts) - word_counts / 2, abs=1
        )
    assert_same_rows(
        rows(
            plan_mix(
                create_corpus_df(spark, "documents", input_rows[::-1]),
                create_schedule_df(spark),
                max_epochs=2.5,
            )
        ),
        plan,
    )


def test_training_order_handles_edge_case_rows(spark):
    input_rows = [
        (1, None, None, "a"),
        (2, " ", None, "a"),
        (3, "x y", None, "a"),
        (3, "x y", None, "a"),
    ]
    input_rows += [
        (None, "no id", None, None),
        (4, "long " * 100_000, None, "b"),
        (5, "", None, "c"),
    ]
    points = {
        "a": [(0.0, 1.0)],
        None: [(0.0, 1.0)],
        "b": [(0.0, 1.0), (2.0, 9.0), (None, 1.0)],
        "c": [(0.0, 1.0)],
    }
    documents = create_corpus_df(spark, "documents", input_rows)
    plan = plan_mix(
        documents, create_schedule_df(spark, points), budget=5, max_epochs=2
    )
    assert values(plan, "doc_id", "taken") == [
        (None, 4),
        (1, 0),
        (2, 0),
        (3, 4),
        (3, 4),
        (4, 200_000),
        (5, 0),
    ]
    ordered_rows = [
        (row["position"], row["doc_id"], row["_key"])
        for row in rows(apply_training_order(documents, plan))
    ]
    assert ordered_rows == [
        (position, i, "extra") for position in (0.25, 0.75) for i in (None, 3, 3, 4)
    ]


def test_steps_preserve_stored_order_across_files_and_splits(spark, tmp_path):
    skewed_df = spark.range(9_000, numPartitions=4).filter("id >= 2000")
    skewed_df.write.option("parquet.block.size", 2_000).parquet(f"{tmp_path}/ordered")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
    result_df = with_steps(session.read.parquet(f"{tmp_path}/ordered"))
    assert values(result_df, "step", "id") == list(enumerate(range(2_000, 9_000)))


def test_steps_are_independent_of_input_partitioning(spark, tmp_path):
    spark.range(600, numPartitions=6).write.parquet(f"{tmp_path}/ordered")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 6)
    result_df = with_steps(session.read.parquet(f"{tmp_path}/ordered"))
    # This setting defaults to the number of available cores, so it drops when an executor is lost.
    session.conf.set("spark.sql.files.minPartitionNum", 2)
    assert values(result_df, "step", "id") == list(enumerate(range(600)))


def test_steps_sort_part_files_numerically_beyond_five_digits(spark, tmp_path):
    part_names = ["20000-a-c999", "20000-a-c1000", "99999-a-c000", "100000-a-c000"]
    for index, part_name in enumerate(part_names):
        table = pa.table({"id": [index], "_metadata": ["own"], "step": ["old"]})
        pq.write_table(table, tmp_path / f"part-{part_name}.parquet")
    result_df = with_steps(spark.read.parquet(str(tmp_path)))
    assert values(result_df, "step", "id", "_metadata") == [
        (i, i, "own") for i in range(4)
    ]


def test_steps_follow_row_order_for_non_file_sources(spark):
    result_df = with_steps(spark.range(50, numPartitions=3).orderBy(F.desc("id")))
    assert values(result_df, "step", "id") == list(enumerate(reversed(range(50))))
    assert with_steps(spark.range(0)).count() == 0


@pytest.mark.parametrize(
    ("weights", "ends"),
    [([1, 2, 3], [2, 0, 2, 2, 2, 4]), ([1, 9], [2, 0, 8, 10]), ([4, 4], [4, 4, 4, 4])],
)
def test_warm_up_preserves_mean_source_weights_and_total(spark, weights, ends):
    schedule_df = warm_up_schedule(
        spark.createDataFrame(list(enumerate(weights)), "source int, weight int")
    )
    assert [
        weight for *_, weight in values(schedule_df, "source", "progress", "weight")
    ] == ends
