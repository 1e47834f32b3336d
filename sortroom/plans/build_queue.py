"""Jobs that process the queue of model build requests.

All builds advance in lockstep, one step per round. Each round trains the models that its steps
require and that this run has not attempted yet, in one batch per model type.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.operators import builds, intents, splits, sweep, tagger
from sortroom.operators.builds import CLASSIFIER, MODEL, PLAIN_TAGGER
from sortroom.operators.scaling import join_lookup, join_summary
from sortroom.plans import inputs
from sortroom.sources.models import (
    ClassifierStore,
    TaggerStore,
    taggers_to_rows,
    taggers_from_rows,
)
from sortroom.sources.tables import TableSourceLike, read_table
from sortroom.sources.versions import content_token
from sortroom.sources.workspace import OutputDir, Workspace

STATUS_TABLE = "build_status"
_ATTEMPTS_SCHEMA = "model_name string, owner bigint, error string"
# Enough to isolate one failing owner among billions, or several among thousands.
_MAX_BISECTIONS = 32


def _train_isolating_failures(
    train: Callable[[DataFrame], DataFrame], owners: DataFrame
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Train models for all owners, bisecting any failed group to isolate the failing owners.

    Returns the results of the successful groups, and the failed owners with an ``error``
    column.
    """
    trained = []
    failed = []
    groups = deque([owners])
    bisections = 0
    while groups:
        group = groups.popleft()
        try:
            trained.append(materialize(train(group)))
        except Exception as error:
            logging.getLogger(__name__).warning("training has failed", exc_info=True)
            median_id, max_id = group.agg(
                F.percentile_approx("owner", 0.5), F.max("owner")
            ).first()
            if median_id != max_id and bisections < _MAX_BISECTIONS:
                groups += [
                    group.filter(F.col("owner") <= median_id),
                    group.filter(F.col("owner") > median_id),
                ]
                bisections += 1
            else:
                failed.append(
                    group.withColumn("error", F.lit(f"training_error: {error!s:.300}"))
                )
    return trained, failed


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


@dataclass(frozen=True)
class _ModelBuilder:
    workspace: Workspace
    intent_rows: DataFrame
    documents: DataFrame

    def build(self, model_name: str, owners: DataFrame, token: str) -> DataFrame:
        """Train and save the named model per owner. Returns each owner with any ``error``."""
        if model_name == CLASSIFIER:
            failed = self._classifiers(owners, token)
        else:
            failed = self._taggers(model_name, owners, token)
        attempts = _union_all(
            [owners.withColumn("error", F.lit(None).cast("string")), *failed]
        )
        errors = attempts.groupBy("owner").agg(F.max("error").alias("error"))
        return errors.withColumn("model_name", F.lit(model_name))

    def _classifiers(self, owners: DataFrame, token: str) -> list[DataFrame]:
        def get_training_rows(group: DataFrame) -> DataFrame:
            return _filter_by_owners(self.intent_rows, "application_id", group)

        trained, failed = _train_isolating_failures(
            lambda group: intents.fit(get_training_rows(group)), owners
        )
        if trained:
            succeeded = reduce(
                lambda acc, group: acc.join(group, "owner", "anti"), failed, owners
            )
            ClassifierStore(self.workspace).save(
                _union_all(trained), get_training_rows(succeeded), token
            )
        return failed

    def _taggers(
        self, model_name: str, owners: DataFrame, token: str
    ) -> list[DataFrame]:
        store = TaggerStore(self.workspace, model_name)
        saved, errors = store.try_load(owners)
        load_failures = errors.toDF("owner", "error")

        def train(group: DataFrame) -> DataFrame:
            documents = _filter_by_owners(self.documents, "use_case_id", group)
            if model_name == PLAIN_TAGGER:
                return taggers_to_rows(
                    tagger.merge_with_saved(saved, tagger.fit(documents))
                )
            return taggers_to_rows(sweep.run_grid_search(documents)[1])

        trained, failed = _train_isolating_failures(
            train, materialize(owners.join(load_failures, "owner", "anti"))
        )
        if trained:
            store.save(taggers_from_rows(_union_all(trained)), token)
        return [load_failures, *failed]


def _filter_by_owners(rows: DataFrame, column: str, owners: DataFrame) -> DataFrame:
    return join_summary(
        rows, owners.toDF(column), column, "semi", spread_by="example_id"
    )


def _process_build_queue(
    spark: SparkSession, data: TableSourceLike, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Run all builds to completion. Returns their steps and the status table."""
    requests = read_table(spark, data, "build_requests")
    intent_rows, _ = splits.holdout_split(inputs.intent_rows(spark, data))
    builder = _ModelBuilder(
        workspace, intent_rows, inputs.load_validated_documents(spark, data, workspace)
    )
    steps = materialize(builds.plan_steps(requests, intent_rows, builder.documents))
    run_id = content_token(requests)
    status_log = workspace.log(STATUS_TABLE)
    attempt_log = workspace.log(f"build_attempts/{run_id}")

    def append_status(records: DataFrame, token: str) -> None:
        new_records = records.join(
            status_log.read(builds.STATUS_SCHEMA), ["build_id", "seq"], "anti"
        )
        status_log.append(new_records, f"{run_id}-{token}")

    append_status(builds.build_records(requests), "started")
    for round_index in range(steps.agg(F.zeroifnull(F.max("turn") + 1)).first()[0]):
        if status_log.has(f"{run_id}-{round_index}-ended"):
            continue
        pending = materialize(
            builds.get_pending_steps(
                steps, round_index, status_log.read(builds.STATUS_SCHEMA)
            )
        )
        append_status(
            builds.step_records(pending, completed=False), f"{round_index}-started"
        )
        to_train = pending.filter(F.col("problem").isNull()).select(*MODEL).distinct()
        to_train = materialize(
            to_train.join(attempt_log.read(_ATTEMPTS_SCHEMA), MODEL, "anti")
        )
        for model_name in to_train.agg(
            F.sort_array(F.collect_set("model_name"))
        ).first()[0]:
            owners = to_train.filter(F.col("model_name") == model_name).select("owner")
            attempt_log.append(
                builder.build(model_name, owners, f"builds-{run_id}-{round_index}")
            )
        completed = join_lookup(
            pending,
            attempt_log.read(_ATTEMPTS_SCHEMA),
            MODEL,
            "left",
            spread_by="build_id",
        )
        completed = completed.withColumn("reason", F.coalesce("problem", "error"))
        append_status(
            builds.step_records(completed, completed=True), f"{round_index}-ended"
        )
    append_status(
        builds.build_records(requests, status_log.read(builds.STATUS_SCHEMA)), "ended"
    )
    return steps, status_log.read(builds.STATUS_SCHEMA)


def run_model_builds(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Process the build requests, training each one's enabled models in order until one fails.

    Returns every enabled step as built, failed or not_run. A step fails if its request is
    incomplete, it has no training data, its saved tagger cannot be loaded, or training raises an
    error. A failure stops only the builds that need that model. A model requested by several builds
    is trained once. Reruns skip work that the ``build_status`` table records as finished.
    """
    return builds.step_outcomes(
        *_process_build_queue(spark, data, Workspace(spark, output_dir))
    )


def build_progress(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Process the build requests and return their status records.

    Each build has a start and an end record, with a pair in between for each attempted step.
    ``seq`` gives their chronological order. The stored table also has a timestamp and a reason.
    """
    _, status = _process_build_queue(spark, data, Workspace(spark, output_dir))
    return status.drop("reason", "recorded_at")
