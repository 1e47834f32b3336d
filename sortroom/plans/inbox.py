"""Jobs that apply the saved models to incoming mail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.operators import extraction, intent_quality, routing
from sortroom.operators.builds import PLAIN_TAGGER
from sortroom.plans.classifiers import load_or_train_classifiers
from sortroom.plans.taggers import saved_taggers
from sortroom.sources.tables import TableSourceLike, read_table
from sortroom.sources.workspace import OutputDir, Workspace


def _read_deduplicated_mails(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    mails = read_table(spark, data, "inbox_mails").select(
        "mail_id", "application_id", "body"
    )
    return materialize(mails.dropDuplicates(["mail_id"]))


def _is_routed() -> Column:
    return F.col("use_case_id").isNotNull()


def _store_routed_mails(
    workspace: Workspace, table: str, routed: DataFrame, unroutable: DataFrame
) -> DataFrame:
    stored_routed = workspace.table(table).replace(routed)
    stored_unroutable = workspace.table(f"unroutable/{table}").replace(unroutable)
    return stored_routed.unionByName(stored_unroutable, allowMissingColumns=True)


def route_mails(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Deduplicate mails by id and route each one to a use case of its application.

    Uses the classifiers in ``output_dir``, training them first if none exist. Mails without a body
    or a classifier get a null use case and are stored separately from the ``routed_mails`` table.
    """
    workspace = Workspace(spark, output_dir)
    routes = routing.route(
        _read_deduplicated_mails(spark, data),
        load_or_train_classifiers(workspace, data),
    )
    routes = materialize(routes)
    routed = routes.filter(_is_routed())
    unroutable = routes.filter(~_is_routed())
    return _store_routed_mails(workspace, "routed_mails", routed, unroutable)


def routing_drift(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Measure drift between each use case's share of incoming mail and of the training data.

    A large ``shift_pct`` or many low-confidence mails indicate that new examples are needed. Uses
    the classifiers in ``output_dir``, training them first if none exist.
    """
    classifiers = load_or_train_classifiers(Workspace(spark, output_dir), data)
    routes = routing.route(_read_deduplicated_mails(spark, data), classifiers)
    return intent_quality.compute_drift(routes, classifiers)


def route_and_extract_mails(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    model_name: str = PLAIN_TAGGER,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Route every mail and extract its entities with the tagger for its predicted use case.

    Uses the classifiers and taggers in ``output_dir``, training them first if none exist. Mails
    with no matching tagger have null entities. Routed mails are written to ``mail_entities``.
    """
    workspace = Workspace(spark, output_dir)
    models = load_or_train_classifiers(workspace, data), saved_taggers(
        workspace, data, model_name
    )
    tagged, untagged = extraction.route_and_extract(
        _read_deduplicated_mails(spark, data), *models
    )
    routed = tagged.unionByName(untagged.filter(_is_routed()), allowMissingColumns=True)
    results = _store_routed_mails(
        workspace, "mail_entities", routed, untagged.filter(~_is_routed())
    )
    is_tagged = F.col("entities").isNotNull().alias("tagged")
    return results.select(
        "mail_id", "application_id", "use_case_id", is_tagged, "entities"
    )
