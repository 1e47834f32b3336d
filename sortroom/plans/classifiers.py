"""Jobs that train, update, tune and evaluate the intent classifiers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.operators import intent_quality, intents, splits
from sortroom.operators.routing import Classifiers, classify
from sortroom.operators.scaling import sum_by_key, join_summary
from sortroom.plans import inputs
from sortroom.plans.inputs import Ids, TrainingSource
from sortroom.sources.models import ClassifierStore
from sortroom.sources.tables import TableSourceLike, read_table
from sortroom.sources.workspace import OutputDir, Workspace


def _train_and_save(
    spark: SparkSession,
    data: TableSourceLike,
    workspace: Workspace,
    source: TrainingSource,
    ids: Ids,
) -> tuple[DataFrame, DataFrame]:
    """Fit and save classifiers. Returns their reloaded counts and the held-out rows."""
    examples = inputs.load_examples(spark, data, workspace, source)
    if source == "tables":
        examples = intents.with_application(
            examples, read_table(spark, data, "use_cases"), "left"
        )
    validated = intents.validate_rows(
        inputs.filter_by_ids(examples, "application_id", ids)
    )
    training, held_out = splits.holdout_split(
        inputs.quarantine_rejected(validated, workspace, "intent_rows")
    )
    store = ClassifierStore(workspace)
    # Null out CSV record ids, since they do not identify stored examples.
    counted_examples = training.withColumn(
        "example_id", F.when(F.lit(source == "tables"), F.col("example_id"))
    )
    store.save(intents.fit(training), counted_examples)
    return store.load(ids), held_out


def _fit(spark: SparkSession, data: TableSourceLike) -> tuple[DataFrame, DataFrame]:
    """Fit classifiers without saving them. Returns the held-out rows and the fitted counts."""
    training, held_out = splits.holdout_split(inputs.intent_rows(spark, data))
    return held_out, materialize(intents.fit(training))


def load_or_train_classifiers(
    workspace: Workspace, data: TableSourceLike
) -> Classifiers:
    """Load the workspace's classifiers, training them first if none are saved."""
    store = ClassifierStore(workspace)
    if store.saves.newest():
        counts = store.load()
    else:
        counts, _ = _train_and_save(workspace.spark, data, workspace, "tables", None)
    return Classifiers.from_counts(counts)


def train_intent_classifiers(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    application_ids: Ids = None,
    source: TrainingSource = "tables",
    output_dir: OutputDir = None,
) -> DataFrame:
    """Train and save each application's classifier, and return its counts and term weights.

    Other applications' classifiers in ``output_dir`` are left unchanged.
    """
    counts, _ = _train_and_save(
        spark, data, Workspace(spark, output_dir), source, application_ids
    )
    return intents.term_weights(counts).drop("rest_n")


def train_intent_classifiers_from_csv(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    application_ids: Ids = None,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Train and save classifiers from the CSV exports, and score the held-out records.

    Returns each held-out record with its actual use case, predicted use case and the prediction's
    log-odds. Rejected records are quarantined.
    """
    counts, held_out = _train_and_save(
        spark, data, Workspace(spark, output_dir), "csv", application_ids
    )
    record_cols = [
        F.col("example_id").alias("record_id"),
        "application_id",
        "use_case_id",
    ]
    return classify(
        held_out.select(*record_cols, "sentence"), Classifiers.from_counts(counts)
    ).select(
        "record_id",
        "application_id",
        "use_case_id",
        F.col("choice.use_case_id").alias("predicted_use_case_id"),
        "choice.log_odds",
    )


def merge_intent_counts(
    spark: SparkSession,
    data: TableSourceLike,
    *,
    cutoff: datetime = inputs.DEFAULT_CUTOFF,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Incrementally update the saved classifiers with examples they have not counted yet.

    If none are saved, they are first trained on the examples from before ``cutoff``. Examples are
    tracked by id, so the merge is idempotent and late-arriving examples are counted exactly once.

    Returns each term's count before ``cutoff``, in the remaining examples, and in total.
    """
    store = ClassifierStore(Workspace(spark, output_dir))
    training, _ = splits.holdout_split(inputs.intent_rows(spark, data))
    if not store.saves.newest():
        initial_batch = training.filter(inputs.is_before_cutoff(cutoff))
        store.save(intents.fit(initial_batch), initial_batch)
    store.merge(training)

    new_counts = intents.fit(training.filter(~inputs.is_before_cutoff(cutoff)))
    merged_counts = intents.with_class_sizes(store.load()).drop("class_terms")
    new_term_counts = new_counts.filter(F.col("term") != intents.ROW_COUNT_TERM).select(
        *intents.COUNT_KEY, F.col("n").alias("new_n")
    )
    old_n = F.col("n") - F.col("new_n")
    return sum_by_key([merged_counts, new_term_counts], intents.COUNT_KEY).select(
        *intents.COUNT_KEY, old_n.alias("old_n"), "new_n", "n", "class_docs"
    )


def intent_top_terms(
    spark: SparkSession, data: TableSourceLike, *, limit: int = 20
) -> DataFrame:
    """Return the most predictive terms for each intent.

    Terms are ranked by their weight against the application's other use cases, with ties broken by
    term. An application with only one use case produces no rows.
    """
    _, counts = _fit(spark, data)
    return intents.top_terms(counts, limit)


def intent_holdout_scores(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Score every held-out sentence against every use case of its application.

    ``log_odds`` is the one-vs-rest score, and ``is_predicted`` flags the top-scoring use case. Ties
    go to the highest id, or to the lower id if there are only two use cases.
    """
    predictions = intent_quality.predict(*_fit(spark, data))
    is_predicted = (F.col("use_case_id") == F.col("choice.use_case_id")).alias(
        "is_predicted"
    )
    return predictions.select(
        "example_id", "application_id", "choice", F.inline("scores")
    ).select("example_id", "use_case_id", "application_id", "log_odds", is_predicted)


def intent_holdout_confusion(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute the classifiers' confusion counts on held-out sentences.

    Returns each observed pair of actual and predicted use case, with its count and its share of the
    actual use case's sentences.
    """
    return intent_quality.confusion_counts(intent_quality.predict(*_fit(spark, data)))


def intent_class_report(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Report each use case's held-out precision, recall and F1 and its application's accuracy.

    The underlying counts are included so that metrics based on small samples can be identified.
    """
    held_out, counts = _fit(spark, data)
    return intent_quality.classification_report(
        intent_quality.predict(held_out, counts), counts
    )


def intent_handover_curve(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute the coverage/accuracy trade-off of sending low-confidence mails to manual review.

    Returns, per application and log-odds threshold, the share of held-out sentences that would
    still be routed and the accuracy on those sentences.
    """
    return intent_quality.handover_curve(intent_quality.predict(*_fit(spark, data)))


def intent_smoothing_sweep(
    spark: SparkSession, data: TableSourceLike, *, output_dir: OutputDir = None
) -> DataFrame:
    """Sweep eleven smoothing values per application and save the classifier with the fewest errors.

    Applications without held-out rows are saved with the default value.
    """
    workspace = Workspace(spark, output_dir)
    held_out, counts = _fit(spark, data)
    errors = intent_quality.smoothing_errors(held_out, counts)
    errors = workspace.table("smoothing_sweep").replace(errors)
    best_alphas = errors.filter("is_best").select(
        "application_id", F.col("alpha").alias("best")
    )
    tuned = join_summary(
        counts, best_alphas, "application_id", "left", spread_by="term"
    )
    tuned = tuned.withColumn("alpha", F.coalesce("best", "alpha")).drop("best")
    training, _ = splits.holdout_split(inputs.intent_rows(spark, data))
    ClassifierStore(workspace).save(tuned, training)
    return errors


def intent_cross_validation(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Estimate each application's routing accuracy by five-fold cross-validation.

    An example's fold is its id modulo 5. Returns one row per application and fold that has both
    training and test rows.
    """
    return intent_quality.cross_validate(inputs.intent_rows(spark, data))


def intent_quarterly_backtest(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Backtest each quarter's routing with a classifier trained on all earlier examples.

    Declining accuracy indicates that quarterly retraining is too infrequent. Quarters are in UTC,
    and examples without a creation timestamp are excluded.
    """
    return intent_quality.backtest(inputs.intent_rows(spark, data))
