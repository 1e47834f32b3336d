"""Convert raw training examples to annotated documents and compute label statistics.

An *annotated document* is a valid example whose ``entities`` are parsed into an array of
(ent_text, label, start_pos, end_pos). This is the input format for training and evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.functions import spans, text
from sortroom.functions.arrays import bind, or_empty
from sortroom.functions.tags import biluo_tags
from sortroom.operators.scaling import sum_by_key, with_computed

ENTITY_FIELDS = ("ent_text", "label", "start_pos", "end_pos")


def _parse_and_validate(examples: DataFrame) -> DataFrame:
    """Parse the ``entities`` literal into ``parsed`` and add ``reject_reason``."""
    parsed = F.col("parsed")
    sentence = F.col("sentence")
    reject_reason = (
        F.when(F.col("use_case_id").isNull(), "no_use_case")
        .when(sentence.isNull(), "no_sentence")
        .when(parsed.isNull(), "bad_literal")
        .when(~spans.spans_in_bounds(parsed, sentence), "bad_offsets")
        .when(F.array_contains(parsed["label"], spans.OTHERS), "reserved_label")
    )
    with_spans = with_computed(examples, parsed=spans.parse_spans(F.col("entities")))
    return with_spans.withColumn("reject_reason", reject_reason)


def _parsed_entities() -> Column:
    return text.with_slicer(
        F.col("sentence"),
        lambda slicer: spans.spans_to_entities(F.col("parsed"), slicer),
    )


def validate_examples(examples: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and, for valid rows, the parsed ``spans`` with their text."""
    entities = F.when(F.col("reject_reason").isNull(), _parsed_entities())
    return _parse_and_validate(examples).withColumn("spans", entities).drop("parsed")


def rejected_examples(validated: DataFrame) -> DataFrame:
    """Return the examples that failed validation, with their raw values and reject reason."""
    return validated.filter(F.col("reject_reason").isNotNull()).drop("spans")


def accepted_documents(validated: DataFrame) -> DataFrame:
    """Return the examples that passed validation as annotated documents."""
    valid_examples = validated.filter(F.col("reject_reason").isNull())
    return valid_examples.withColumn("entities", F.col("spans")).drop(
        "spans", "reject_reason"
    )


def to_annotated_documents(examples: DataFrame) -> DataFrame:
    """Convert raw examples to annotated documents, dropping invalid rows."""
    valid_examples = _parse_and_validate(examples).filter(
        F.col("reject_reason").isNull()
    )
    return valid_examples.withColumn("entities", _parsed_entities()).drop(
        "parsed", "reject_reason"
    )


def explode_gold_spans(documents: DataFrame) -> DataFrame:
    """Return one row per annotated entity; ``ent_pos`` is its index in the ``entities`` array."""
    exploded = documents.select(
        "*", F.posexplode("entities").alias("ent_pos", "entity")
    )
    return exploded.select("example_id", "ent_pos", "use_case_id", "entity.*")


def label_counts(documents: DataFrame) -> DataFrame:
    """Count annotated ``spans`` per use case and label."""
    labels = documents.select("use_case_id", F.explode("entities.label").alias("label"))
    return labels.groupBy("use_case_id", "label").agg(F.count("*").alias("spans"))


def label_stats(documents: DataFrame) -> DataFrame:
    """Count ``spans`` and the ``examples`` containing them per use case and label."""
    labels = F.col("entities.label")
    mentions = documents.select(
        "use_case_id",
        F.size(labels).alias("span_count"),
        F.posexplode(F.concat(labels, F.array_distinct(labels))).alias(
            "position", "label"
        ),
    )
    is_span = F.col("position") < F.col("span_count")
    return mentions.groupBy("use_case_id", "label").agg(
        F.count_if(is_span).alias("spans"), F.count_if(~is_span).alias("examples")
    )


def tagged_tokens(documents: DataFrame) -> DataFrame:
    """Return one row per token with its offsets and BILUO ``tag``. Requires no shuffle."""
    sentence = F.col("sentence")
    token_structs = F.arrays_zip(
        text.tokens(sentence).alias("token"),
        text.token_ends(sentence).alias("end_pos"),
        biluo_tags(F.col("entities"), sentence).alias("tag"),
    )
    start_pos = (F.col("end_pos") - F.length("token")).alias("start_pos")
    return (
        documents.select(
            "example_id", F.posexplode(token_structs).alias("token_pos", "item")
        )
        .select("example_id", "token_pos", "item.*")
        .select("example_id", "token_pos", "token", start_pos, "end_pos", "tag")
    )


def find_misaligned_spans(documents: DataFrame) -> DataFrame:
    """Return distinct spans that split a word, start or end on whitespace, or overlap another."""

    def get_misaligned(fixed_width_text: Column) -> Column:
        def with_text(span: Column) -> Column:
            return span.withField(
                "ent_text",
                text.slice_text(fixed_width_text, span.start_pos, span.end_pos),
            )

        flagged_spans = spans.alignment_flags(F.col("entities"), fixed_width_text)
        return F.transform(F.filter(flagged_spans, spans.is_misaligned), with_text)

    misaligned_spans = F.inline(
        bind(text.to_fixed_width(F.col("sentence")), get_misaligned)
    )
    return documents.select("example_id", "use_case_id", misaligned_spans).select(
        "example_id",
        "start_pos",
        "end_pos",
        "label",
        "use_case_id",
        "ent_text",
        "bad_start",
        "bad_end",
        "overlapping",
    )


def declared_labels(catalog: DataFrame) -> DataFrame:
    """Return the sorted distinct ``labels`` and number of catalog ``entries`` per use case."""
    return catalog.groupBy("use_case_id").agg(
        F.sort_array(F.collect_set("entity_name")).alias("labels"),
        F.count("*").alias("entries"),
    )


def catalog_labels(use_cases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every use case with its declared labels, or an empty array if it has none."""
    return (
        use_cases.join(declared_labels(catalog), "use_case_id", "left")
        .withColumn("labels", or_empty("labels"))
        .fillna({"entries": 0})
    )


def catalog_coverage(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report whether each label of a use case appears in the catalog, the annotations or both."""
    catalog_entries = catalog.dropna(subset=["use_case_id", "entity_name"]).select(
        "use_case_id",
        F.col("entity_name").alias("label"),
        F.lit(1).alias("catalog_entries"),
        F.col("status").cast("int").alias("active_entries"),
    )
    coverage = (
        F.when(F.col("spans") == 0, "catalog_only")
        .when(F.col("catalog_entries") == 0, "annotated_only")
        .otherwise("both")
    )
    return sum_by_key(
        [catalog_entries, label_counts(documents)], ["use_case_id", "label"]
    ).select(
        "use_case_id",
        "label",
        "catalog_entries",
        (F.col("active_entries") > 0).alias("active"),
        "spans",
        coverage.alias("coverage"),
    )
