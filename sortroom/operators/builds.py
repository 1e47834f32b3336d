"""Plan the ordered steps of build requests and generate their status records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.operators.scaling import join_summary

# Model names used in requests for the intent classifier, the plain tagger and the swept tagger.
CLASSIFIER = "classifier"
PLAIN_TAGGER = "Model1"
SWEPT_TAGGER = "Model2"
MODEL = ["model_name", "owner"]

STATUS_SCHEMA = """
    build_id bigint, seq int, use_case_id bigint, step int, step_name string, completed boolean,
    success boolean, msg string, reason string, recorded_at timestamp
"""
# Downstream consumers expect these exact status messages, including the misspelling.
_OF_BUILD = "Started build job"
_STARTED = "Started build"
_BUILT = "Build successfull"
_FAILED = "Build failed"


def plan_steps(
    requests: DataFrame, intent_rows: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each enabled step with its order in the build (``turn``) and the model's ``owner``.

    ``size`` is the training row count. ``problem`` is the reason the step cannot succeed, if any.
    """
    indexed_models = F.transform(
        "models", lambda model, step: model.withField("step", step)
    )
    enabled_models = F.posexplode(
        F.filter(indexed_models, lambda model: model.enabled)
    ).alias("turn", "model")
    steps = requests.select("build_id", "use_case_id", "application_id", enabled_models)
    for join_key, training_data, count_column in (
        ("application_id", intent_rows, "intent_rows"),
        ("use_case_id", documents, "documents"),
    ):
        row_counts = training_data.groupBy(join_key).agg(
            F.count("*").alias(count_column)
        )
        steps = join_summary(steps, row_counts, join_key, "left", spread_by="build_id")

    name = F.col("model.model_name")
    owner = F.when(name == CLASSIFIER, F.col("application_id")).otherwise(
        F.col("use_case_id")
    )
    row_count = F.when(name == CLASSIFIER, F.col("intent_rows")).otherwise(
        F.col("documents")
    )
    failure_reason = (
        F.when(F.col("use_case_id").isNull(), "no_use_case")
        .when(F.col("application_id").isNull(), "no_application")
        .when(
            name.isNull() | ~name.isin(CLASSIFIER, PLAIN_TAGGER, SWEPT_TAGGER),
            "unknown_model",
        )
        .when(row_count.isNull(), "nothing_to_train")
    )
    return steps.select(
        "build_id",
        "use_case_id",
        "turn",
        "model.step",
        "model.model_name",
        owner.alias("owner"),
        row_count.alias("size"),
        failure_reason.alias("problem"),
    )


def _completed_steps(status: DataFrame) -> DataFrame:
    return status.filter(F.col("completed") & F.col("step").isNotNull())


def get_pending_steps(steps: DataFrame, turn: int, status: DataFrame) -> DataFrame:
    """Return the incomplete steps at position ``turn``, excluding failed builds."""
    is_failed_or_done = ~F.col("success") | (F.col("seq") == 2 * turn + 2)
    excluded_builds = _completed_steps(status).filter(is_failed_or_done)
    return steps.filter(F.col("turn") == turn).join(excluded_builds, "build_id", "anti")


def _make_status_records(
    df: DataFrame, completed: bool, **columns: Column
) -> DataFrame:
    reason = F.col("reason") if completed else F.lit(None).cast("string")
    return df.withColumns(columns).select(
        "build_id",
        F.col("seq").cast("int"),
        "use_case_id",
        F.col("step").cast("int"),
        "step_name",
        F.lit(completed).alias("completed"),
        reason.isNull().alias("success"),
        "msg",
        reason.alias("reason"),
        F.current_timestamp().alias("recorded_at"),
    )


def step_records(steps: DataFrame, completed: bool) -> DataFrame:
    """Create step start records, or end records if ``completed`` (requires a ``reason`` column)."""
    seq = 2 * F.col("turn") + (2 if completed else 1)
    end_message = F.when(F.col("reason").isNull(), _BUILT).otherwise(_FAILED)
    message = end_message if completed else F.lit(_STARTED)
    return _make_status_records(
        steps, completed, seq=seq, step_name=F.col("model_name"), msg=message
    )


def build_records(requests: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Create build start records, or end records if given the ``status`` of all steps."""
    build_columns = {
        "step": F.lit(None),
        "step_name": F.lit("build"),
        "msg": F.lit(_OF_BUILD),
    }
    if status is None:
        return _make_status_records(requests, False, seq=F.lit(0), **build_columns)
    step_summary = _completed_steps(status).groupBy("build_id")
    step_summary = step_summary.agg(
        F.max("seq").alias("seq"), F.max("reason").alias("reason")
    )
    return _make_status_records(
        requests.join(step_summary, "build_id", "left"),
        True,
        seq=F.zeroifnull("seq") + 1,
        **build_columns,
    )


def step_outcomes(steps: DataFrame, status: DataFrame) -> DataFrame:
    """Mark each step as built, failed or not_run, with a ``trained_on`` row count if built."""
    completed_steps = _completed_steps(status).select("build_id", "step", "success")
    success = F.col("success")
    return steps.join(completed_steps, ["build_id", "step"], "left").select(
        "build_id",
        "step",
        "model_name",
        F.when(success, "built")
        .when(~success, "failed")
        .otherwise("not_run")
        .alias("outcome"),
        F.when(success, F.col("size")).alias("trained_on"),
    )
