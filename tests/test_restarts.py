"""Test exactly-once processing when a job crashes just before a commit and is restarted."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from sortroom.folders import Folder
from sortroom.jobs import discover_jobs
from sortroom.operators import sweep
from sortroom.sources.models import TaggerStore
from sortroom.sources.workspace import Workspace
from sortroom.streaming import examples, mail
from tests.support import assert_same_rows, index_by_key, rows, query_rows, utc

JOBS = discover_jobs()
FIXED_TIME = utc(2025, 1, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the Spark application."""


@pytest.fixture
def run_with_stops(spark, awkward_data, tmp_path, monkeypatch):
    """Retry a job to completion, failing the first and third commit to each matching output."""

    def run(name, outputs, **options):
        attempts = Counter()
        original_commit = Folder.touch

        def flaky_commit(version_dir, marker):
            output = version_dir.path.removeprefix(str(tmp_path)).rpartition("/")[0]
            attempts[output] += 1
            if attempts[output] in (1, 3) and any(part in output for part in outputs):
                raise SimulatedCrash("stopped on purpose")
            original_commit(version_dir, marker)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "touch", flaky_commit)
            for restart_count in range(20):
                try:
                    result = rows(
                        JOBS[name](spark, awkward_data, output_dir=tmp_path, **options)
                    )
                except (SimulatedCrash, StreamingQueryException) as error:
                    assert "stopped on purpose" in str(error)
                else:
                    assert restart_count >= len(outputs)
                    return result
        raise AssertionError("the job never finished")

    return run


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path)


@pytest.mark.parametrize(
    ("name", "outputs"),
    [
        ("merge_intent_counts", ["saves/classifier"]),
        ("stream_route_mails", ["landing", "batches", "live"]),
        ("stream_routing_volume", ["batches", "live"]),
        ("stream_intent_counts", ["saves/classifier"]),
    ],
)
def test_job_recovers_from_crashes_and_is_idempotent(
    spark, awkward_data, tmp_path, run_with_stops, name, outputs
):
    expected = query_rows(awkward_data, name)
    assert_same_rows(run_with_stops(name, outputs), expected)
    assert_same_rows(
        rows(JOBS[name](spark, awkward_data, output_dir=tmp_path)), expected
    )


def test_intake_ingests_each_example_exactly_once(
    awkward_data, run_with_stops, workspace
):
    counts = run_with_stops("stream_annotation_intake", ["live"])
    assert_same_rows(counts, query_rows(awkward_data, "stream_annotation_intake"))
    tables = examples.VALID_TABLE, examples.REJECTED_TABLE
    stored_rows = [row for table in tables for row in rows(workspace.log(table).read())]
    reasons = {
        i: row.get("reject_reason")
        for i, row in index_by_key(stored_rows, "example_id").items()
    }
    expected = query_rows(awkward_data, "judged_examples")
    assert reasons == {row["example_id"]: row["reject_reason"] for row in expected}


def test_extraction_processes_each_mail_exactly_once(
    awkward_data, run_with_stops, workspace
):
    tagged = run_with_stops("stream_extract_entities", [mail.UNTAGGED_TABLE], batches=2)
    processed = index_by_key(
        tagged + rows(workspace.log(mail.UNTAGGED_TABLE).read()), "mail_id"
    )
    assert (
        processed.keys()
        == index_by_key(query_rows(awkward_data, "route_mails"), "mail_id").keys()
    )


def test_restarted_builds_do_not_duplicate_training_or_status_rows(
    awkward_data, run_with_stops, workspace
):
    steps = run_with_stops("run_model_builds", ["build_status", "saves/Model2"])
    assert_same_rows(steps, query_rows(awkward_data, "run_model_builds"))
    status = index_by_key(
        rows(workspace.log("build_status").read()), "build_id", "step", "completed"
    )
    status_counts = Counter(completed for _, _, completed in status)
    assert status_counts[False] == status_counts[True]
    assert {
        row["runs"] for row in rows(TaggerStore(workspace, "Model1").load().profiles)
    } == {1}
