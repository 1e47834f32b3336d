"""Test the side outputs that jobs write to their workspace."""

import json

import pytest

from sortroom.__main__ import main
from sortroom.jobs import discover_jobs
from sortroom.plans import classifiers, evaluation, inbox, training_sets
from sortroom.sources.models import ClassifierStore
from sortroom.sources.tables import read_table
from sortroom.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    rows,
    query_rows,
    read_table_rows,
    values,
    write_tables,
)

JOBS = discover_jobs()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        ("import_training_csv", "training_csv", "import_training_csv"),
        ("import_catalog_csv", "catalog_csv", "import_catalog_csv"),
        ("train_intent_classifiers_from_csv", "training_csv", "import_training_csv"),
    ],
)
def test_quarantine_contains_raw_rows_and_reject_reasons(
    spark, awkward_data, workspace, job, table, statement
):
    JOBS[job](spark, awkward_data, output_dir=workspace.root.path)
    raw_rows = read_table_rows(awkward_data, table)
    key = next(iter(raw_rows[0]))
    reasons = {
        row[key]: row["reject_reason"] for row in query_rows(awkward_data, statement)
    }
    rejected = [row for row in raw_rows if reasons.get(row[key])]
    expected = [row | {"reject_reason": reasons[row[key]]} for row in rejected]
    quarantined = workspace.table(f"quarantine/{table}").read().select(*expected[0])
    assert_same_rows(rows(quarantined), expected)


@pytest.mark.parametrize(
    ("job", "table", "owner"),
    [
        ("training_rows_by_application", "training_rows", "application_id"),
    ],
)
def test_output_partition_can_be_read_independently(
    spark, awkward_data, tmp_path, job, table, owner
):
    result = JOBS[job](spark, awkward_data, output_dir=tmp_path)
    partition_df = spark.read.parquet(f"{tmp_path}/{table}/v*/{owner}=1")
    assert_same_rows(
        rows(partition_df), rows(result.filter(f"{owner} = 1").drop(owner))
    )


def test_retraining_one_application_preserves_other_models(
    spark, awkward_data, tmp_path, workspace
):
    classifiers.train_intent_classifiers(spark, awkward_data, output_dir=tmp_path)
    other_models = rows(ClassifierStore(workspace).load().filter("application_id != 1"))
    new_data_dir = write_tables(
        tmp_path / "newer",
        use_cases=[(1, 1), (5, -2)],
        training_examples=[(1, "fresh", None, 1), (2, "unwanted", None, 5)],
    )
    trained = classifiers.train_intent_classifiers(
        spark, new_data_dir, application_ids=[1], output_dir=tmp_path
    )
    assert values(trained, "application_id", "term") == [(1, "fresh")]
    assert (tmp_path / "modelfiles/classifiers/app--2-classifier.model").is_dir()
    assert_same_rows(
        rows(ClassifierStore(workspace).load().filter("application_id != 1")),
        other_models,
    )


def test_routing_uses_the_saved_smoothing(spark, sample_data, tmp_path):
    sweep = rows(
        classifiers.intent_smoothing_sweep(spark, sample_data, output_dir=tmp_path)
    )
    held_out = index_by_key(
        group_by_key(query_rows(sample_data, "intent_rows"), "fold")[3], "example_id"
    )
    mails = [(i, row["application_id"], row["sentence"]) for i, row in held_out.items()]
    inbox_dir = write_tables(tmp_path / "inbox", inbox_mails=mails)
    routed = inbox.route_mails(spark, inbox_dir, output_dir=tmp_path)
    routes = group_by_key(rows(routed), "application_id")
    best_points = [point for point in sweep if point["is_best"]]
    assert any(point["alpha"] != 1 for point in best_points)
    for point in best_points:
        app_routes = routes[point["application_id"]]
        errors = sum(
            row["use_case_id"] != held_out[row["mail_id"]]["use_case_id"]
            for row in app_routes
        )
        assert errors == point["errors"]


def test_unroutable_mails_are_written_to_separate_table(spark, awkward_data, workspace):
    inbox.route_mails(spark, awkward_data, output_dir=workspace.root.path)
    expected = query_rows(awkward_data, "route_mails")
    for table, is_routed in (
        ("routed_mails", True),
        ("unroutable/routed_mails", False),
    ):
        expected_subset = [
            row for row in expected if (row["use_case_id"] is not None) == is_routed
        ]
        assert_same_rows(rows(workspace.table(table).read()), expected_subset)


def test_split_holds_out_a_fifth_of_each_application(
    spark, large_scale_spark, awkward_data, workspace, tmp_path
):
    split = rows(
        training_sets.train_test_split(spark, awkward_data, output_dir=tmp_path)
    )
    assert len(index_by_key(split, "example_id")) == len(
        query_rows(awkward_data, "intent_rows")
    )
    for app_rows in group_by_key(split, "application_id").values():
        test_size = -(-len(app_rows) // 5)
        assert {(row["application_rows"], row["test_rows"]) for row in app_rows} == {
            (len(app_rows), test_size)
        }
        assert sum(row["is_test"] for row in app_rows) == test_size
    test_ids = sorted((row["example_id"],) for row in split if row["is_test"])
    assert values(workspace.table("split/test").read(), "example_id") == test_ids

    reversed_single_app_dir = write_tables(
        tmp_path / "alone",
        use_cases=group_by_key(
            read_table_rows(awkward_data, "use_cases"), "application_id"
        )[1],
        training_examples=read_table_rows(awkward_data, "training_examples")[::-1],
    )
    single_app_split = rows(
        training_sets.train_test_split(large_scale_spark, reversed_single_app_dir)
    )
    assert_same_rows(
        single_app_split, [row for row in split if row["application_id"] == 1]
    )
    reseeded_split = training_sets.train_test_split(spark, awkward_data, seed=4)
    assert values(reseeded_split.filter("is_test"), "example_id") != test_ids


def parse_cells_strictly(text):
    def reject_duplicate_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else None

    try:
        matrix = json.loads(text, object_pairs_hook=reject_duplicate_keys)
        cells = [
            (row, column, n)
            for row, counts in matrix.items()
            for column, n in counts.items()
        ]
    except (TypeError, ValueError, AttributeError):
        return None
    return (
        cells
        if all(type(n) is int and -(2**63) <= n < 2**63 for *_, n in cells)
        else None
    )


def test_default_workspaces_are_unique_and_under_checkpoint_dir(spark):
    first = Workspace(spark).root.path
    second = Workspace(spark).root.path
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_command_line_passes_options_to_the_job(spark, awkward_data, tmp_path):
    options = ["--application-ids", "2", "--source", "csv"]
    options += ["--output-dir", str(tmp_path / "models")]
    main(
        [
            "train_intent_classifiers",
            awkward_data,
            "--result",
            str(tmp_path / "result"),
            *options,
        ]
    )
    trained = (
        spark.read.parquet(str(tmp_path / "result")).select("application_id").distinct()
    )
    assert values(trained, "application_id") == [(2,)]
    assert (tmp_path / "models/modelfiles/classifiers/app-2-classifier.model").is_dir()
