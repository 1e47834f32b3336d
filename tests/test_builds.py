"""Test that build steps run in order and a failure only stops builds that depend on that model."""

import pytest
from pyspark.sql import functions as F

from sortroom.operators import intents
from sortroom.plans import build_queue
from sortroom.sources.models import ClassifierStore
from sortroom.sources.workspace import Workspace
from tests.support import rows, values, write_tables


def write_build_tables(base_dir, build_specs):
    """Write synthetic use cases 1 to 3, one per application, and a build per (use case, steps)."""
    return write_tables(
        base_dir / "data",
        use_cases=[(i, i) for i in (1, 2, 3)],
        training_examples=[(5 * i, "pay fee", "[(4, 7, 'Fee')]", i) for i in (1, 2, 3)],
        build_requests=[
            (
                build_id,
                use_case_id,
                use_case_id,
                [(name, name != "off") for name in step_names],
            )
            for build_id, (use_case_id, step_names) in enumerate(build_specs)
        ],
    )


@pytest.fixture
def faulty_training(monkeypatch):
    """Make classifier training for application 2 fail inside its Spark task."""
    original_fit = intents.fit
    sentence = F.when(
        F.col("application_id") == 2, F.raise_error(F.lit("made up"))
    ).otherwise(F.col("sentence"))
    monkeypatch.setattr(
        intents, "fit", lambda df: original_fit(df.withColumn("sentence", sentence))
    )


def test_training_error_does_not_affect_other_builds(spark, tmp_path, faulty_training):
    data_dir = write_build_tables(
        tmp_path, [(use_case_id, ["classifier"] * 2) for use_case_id in (1, 2, 3)]
    )
    steps = build_queue.run_model_builds(spark, data_dir, output_dir=tmp_path)
    outcomes = [outcome for *_, outcome in values(steps, "build_id", "step", "outcome")]
    assert outcomes == ["built", "built", "failed", "not_run", "built", "built"]
    saved_models = ClassifierStore(Workspace(spark, tmp_path)).load()
    assert set(values(saved_models, "application_id")) == {(1,), (3,)}
