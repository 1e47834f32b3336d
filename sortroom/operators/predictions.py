"""Validate, threshold and flatten stored tagger predictions.

``predictions`` has the columns prediction_id, model_id, example_id, sentence and beams. ``models``
has model_id, use_case_id and a non-null threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.functions.arrays import or_empty
from sortroom.functions.hypotheses import (
    VALIDATION_ERRORS,
    first_validation_error,
    is_valid_and_meets_threshold,
    filter_hypotheses,
    ranked_hypotheses,
)
from sortroom.operators.gold import ENTITY_FIELDS, explode_gold_spans
from sortroom.operators.scaling import join_lookup, join_summary, top_n_per_group

# Used when a registered model has no stored threshold.
DEFAULT_THRESHOLD = 0.10


def registered_models(registry: DataFrame) -> DataFrame:
    """Return the registry rows that have a use case, filling null thresholds with the default."""
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return registry.filter(F.col("use_case_id").isNotNull()).withColumn(
        "threshold", threshold
    )


def with_model(predictions: DataFrame, models: DataFrame, *columns: str) -> DataFrame:
    """Add the given model columns to predictions, dropping those with an unknown model."""
    lookup = models.select("model_id", *columns)
    return join_summary(predictions, lookup, "model_id", spread_by="prediction_id")


def join_documents_to_models(documents: DataFrame, models: DataFrame) -> DataFrame:
    """Join each document to every model of its use case."""
    lookup = models.select("model_id", "use_case_id")
    return join_summary(documents, lookup, "use_case_id", spread_by="example_id")


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each model and example."""
    with_example_id = predictions.filter(F.col("example_id").isNotNull())
    newest_first = [F.desc("prediction_id")]
    return top_n_per_group(
        with_example_id, ["model_id", "example_id"], newest_first, 1, "age"
    ).drop("age")


def kept_hypotheses(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Replace ``beams`` with ``kept``, the valid hypotheses that meet the model's threshold."""
    return (
        with_model(predictions, models, "use_case_id", "threshold")
        .withColumn("kept", filter_hypotheses(F.col("beams"), F.col("threshold")))
        .drop("beams", "threshold")
    )


def kept_entities(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Explode kept hypotheses to one row per entity, with the original beam and entity indices."""
    beam = F.col("beam")
    span = beam.locs[F.col("ent_pos")]
    return (
        with_model(predictions, models, "use_case_id", "threshold")
        .select("*", F.posexplode("beams").alias("beam_pos", "beam"))
        .filter(is_valid_and_meets_threshold(beam, F.col("threshold")))
        .select("*", F.posexplode(beam.ents).alias("ent_pos", "name"))
        .select(
            "prediction_id",
            "beam_pos",
            "ent_pos",
            "model_id",
            "use_case_id",
            "example_id",
            "beam.score",
            "name.ent_text",
            "name.label",
            span.start_pos.alias("start_pos"),
            span.end_pos.alias("end_pos"),
        )
    )


def predicted_counts(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Count how often each model predicts each entity at the same offsets."""
    entities = kept_entities(predictions, models)
    return entities.groupBy("model_id", "use_case_id", *ENTITY_FIELDS).agg(
        F.count("*").alias("n")
    )


def matched_counts(
    documents: DataFrame, predictions: DataFrame, models: DataFrame
) -> DataFrame:
    """Count pairs of kept and annotated entities that match on text and label.

    Both sides are pre-aggregated and their counts multiplied, which avoids a many-to-many join.
    """
    join_keys = ["use_case_id", "ent_text", "label"]
    annotated = (
        explode_gold_spans(documents)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("annotated_n"))
    )
    predicted = predicted_counts(predictions, models).withColumnRenamed(
        "n", "predicted_n"
    )
    matched = join_lookup(
        predicted, annotated, join_keys, spread_by=["model_id", "start_pos"]
    )
    pair_count = F.col("predicted_n") * F.col("annotated_n")
    return matched.select(
        "model_id", *ENTITY_FIELDS, "predicted_n", "annotated_n", pair_count.alias("n")
    )


def attach_by_text(
    documents: DataFrame, predictions: DataFrame, models: DataFrame
) -> DataFrame:
    """Match each model's documents to its latest prediction for the identical text.

    The join key is the text's SHA-256 digest, which avoids shuffling the text itself.
    """
    digest = F.unhex(F.sha2(F.col("sentence"), 256))
    kept_beams = or_empty(
        F.filter(
            "beams", lambda beam: is_valid_and_meets_threshold(beam, F.col("threshold"))
        )
    )
    prediction_summary = F.struct(
        "prediction_id", F.size(kept_beams).alias("kept_hypotheses")
    )
    latest_by_digest = (
        with_model(predictions.withColumn("digest", digest), models, "threshold")
        .groupBy("model_id", "digest")
        .agg(F.count("*").alias("candidates"), F.max(prediction_summary).alias("last"))
    )
    model_documents = join_documents_to_models(
        documents.withColumn("digest", digest), models
    )
    joined = join_lookup(
        model_documents,
        latest_by_digest,
        ["model_id", "digest"],
        "left",
        spread_by="example_id",
    )
    return joined.fillna({"candidates": 0}).select(
        "model_id", "example_id", "candidates", "last.*"
    )


def entity_confidence(predictions: DataFrame) -> DataFrame:
    """Sum the scores of the valid hypotheses that contain each entity, per prediction."""
    ranked = F.posexplode(ranked_hypotheses(F.col("beams"))).alias("rank", "hypothesis")
    # Both aggregations reuse one shuffle of the nested rows, which is cheaper than aggregating
    # within arrays.
    entity_scores = (
        predictions.repartition("prediction_id")
        .select("prediction_id", "model_id", ranked)
        .select("*", "hypothesis.score", F.inline("hypothesis.entities"))
        .drop("hypothesis")
        .distinct()
    )
    return entity_scores.groupBy("prediction_id", *ENTITY_FIELDS, "model_id").agg(
        F.count("*").cast("int").alias("hypotheses"),
        F.sum("score").alias("confidence"),
        (F.min("rank") == 0).alias("in_best"),
    )


def count_hypothesis_defects(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Count each prediction's hypotheses by validation status and flag if its model is known."""
    statuses = or_empty(
        F.transform(
            "beams",
            lambda beam: F.coalesce(first_validation_error(beam), F.lit("sound")),
        )
    )
    validated = predictions.select(
        "prediction_id", "model_id", statuses.alias("verdicts")
    )
    known_models = models.select("model_id", F.lit(True).alias("known"))
    total = F.size("verdicts")
    return join_summary(
        validated, known_models, "model_id", "left", spread_by="prediction_id"
    ).select(
        "prediction_id",
        "model_id",
        F.col("known").isNotNull().alias("known_model"),
        total.alias("hypotheses"),
        *(
            (total - F.size(F.array_remove("verdicts", status))).alias(status)
            for status in (*VALIDATION_ERRORS, "sound")
        ),
    )


def rejected_hypotheses(predictions: DataFrame) -> DataFrame:
    """Return one row per invalid hypothesis, with its prediction, index and reject reason."""
    beams = F.posexplode("beams").alias("beam_pos", "hypothesis")
    return (
        predictions.select("prediction_id", "model_id", beams)
        .withColumn("reject_reason", first_validation_error(F.col("hypothesis")))
        .filter(F.col("reject_reason").isNotNull())
    )


def split_hypotheses(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Return each prediction's IDs, kept hypotheses (``beams``) and invalid ones (``rejected``)."""

    def rejection_or_null(beam: Column, position: Column) -> Column:
        fields = (
            position.alias("beam_pos"),
            beam.alias("hypothesis"),
            first_validation_error(beam).alias("reject_reason"),
        )
        return F.when(first_validation_error(beam).isNotNull(), F.struct(*fields))

    thresholds = models.select("model_id", "threshold")
    with_threshold = join_summary(
        predictions, thresholds, "model_id", "left", spread_by="prediction_id"
    )
    return with_threshold.select(
        "prediction_id",
        "model_id",
        "example_id",
        F.filter(
            "beams", lambda beam: is_valid_and_meets_threshold(beam, F.col("threshold"))
        ).alias("beams"),
        F.array_compact(F.transform("beams", rejection_or_null)).alias("rejected"),
    )
