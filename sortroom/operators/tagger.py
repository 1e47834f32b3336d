"""Entity taggers, one per use case: log-linear token classifiers that are trained by aggregation.

A parameter is keyed by an observed combination of use case, token feature and tag. Its weight has
two parts. The first is derived from its count ``n``, as in naive Bayes, so the first pass is a
single ``groupBy`` and a saved tagger is trained incrementally by adding counts. The second is a
``correction`` that further passes adjust; see ``passes``.

A tagger has separate parameters for every word, so its size grows with its vocabulary. To apply
taggers, Spark partitions the texts evenly and sends each task the parameters its partition can use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from sortroom.folders import materialize
from sortroom.functions import features
from sortroom.functions.arrays import or_empty
from sortroom.functions.spans import spans_to_entities
from sortroom.functions.text import Slicer, to_fixed_width, with_slicer, tokens
from sortroom.operators import block_math, path_search, token_arrays
from sortroom.operators.placement import (
    repartition_by_use_case,
    colocate_with_parameters,
)
from sortroom.operators.pretraining import PretrainedModel
from sortroom.operators.scaling import join_summary, with_computed

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(block_math)
cloudpickle.register_pickle_by_value(path_search)
cloudpickle.register_pickle_by_value(token_arrays)

PARAMETER_KEY = ("use_case_id", "feature", "tag")
DEFAULT_ALPHA = 0.1
# Maximum number of hypotheses per text, and their minimum probability relative to the best one.
BEAM_WIDTH = 16
BEAM_DENSITY = 0.0001

_COUNTS_SCHEMA = "use_case_id bigint, feature bigint, tag string, n bigint"
LOSSES_SCHEMA = "use_case_id bigint, tokens bigint, losses array<double>"
TAGGINGS_TYPE = "array<struct<score:double,entities:array<struct<start_pos:int,end_pos:int,label:string>>>>"


@dataclass(frozen=True)
class Taggers:
    """A collection of taggers, one per use case.

    Attributes:
        profiles: One row per use case with its sorted ``labels``, the ``new_labels`` added by the
            last training run, the number of examples ``trained_on`` in that run, and the
            cumulative ``runs`` and ``examples_seen``.
        parameters: Rows of use_case_id, feature, tag, n, alpha and correction.
        base: A base model, shared by the taggers whose profile has ``pretrained`` set.
    """

    profiles: DataFrame
    parameters: DataFrame
    base: PretrainedModel | None = None

    def built_on(self, base: PretrainedModel) -> Taggers:
        """Return a copy that uses ``base`` as its pretrained base model."""
        return Taggers(
            self.profiles.withColumn("pretrained", F.lit(True)), self.parameters, base
        )

    def without(self, use_cases: DataFrame) -> Taggers:
        """Return a copy that excludes the given use cases."""
        remaining = join_summary(
            self.parameters, use_cases, "use_case_id", "anti", spread_by="feature"
        )
        return Taggers(
            self.profiles.join(use_cases, "use_case_id", "anti"), remaining, self.base
        )

    def materialized(self) -> Taggers:
        """Return a copy with the profiles and parameters materialized for reuse."""
        return Taggers(
            materialize(self.profiles), materialize(self.parameters), self.base
        )


def build_profiles(documents: DataFrame) -> DataFrame:
    """Build the tagger profiles for a first training run on these documents."""
    labels = F.posexplode_outer(F.array_distinct("entities.label")).alias(
        "position", "label"
    )
    example_count = F.count_if(F.coalesce("position", F.lit(0)) == 0)
    distinct_labels = F.sort_array(F.collect_set("label"))
    return (
        documents.select("use_case_id", labels)
        .groupBy("use_case_id")
        .agg(
            *(distinct_labels.alias(name) for name in ("labels", "new_labels")),
            *(example_count.alias(name) for name in ("trained_on", "examples_seen")),
            F.lit(1).alias("runs"),
            F.lit(False).alias("pretrained"),
        )
    )


def _token_arrays(texts: DataFrame, **extra_cols: Column) -> DataFrame:
    """Convert texts to the input format of ``token_arrays`` and append ``extra_cols``."""
    tokenized = texts.withColumn("tokens", tokens(F.col("sentence")))
    words = features.word_slots(F.col("tokens"))
    borders = features.border_slots(F.col("tokens"))
    slots = features.template_slots(F.col("words"), F.col("borders"))
    return with_computed(tokenized, words=words, borders=borders).select(
        F.col("use_case_id").cast("long"),
        F.struct(*slots).alias("slots"),
        F.transform("tokens", F.length).alias("token_sizes"),
        to_fixed_width(F.col("sentence")).alias("wide"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def feature_occurrences(documents: DataFrame) -> DataFrame:
    """Return one row per ``feature`` of each token that has a training ``tag``.

    Rows are co-located by use case, so most of the counting happens map-side, before the shuffle.
    """
    extra_cols = {"example_id": F.col("example_id"), "spans": F.col("entities")}
    annotated = _token_arrays(repartition_by_use_case(documents), **extra_cols)
    feature_cols = [f"feature_{template}" for template in range(features.NUM_TEMPLATES)]
    schema = annotated.select("use_case_id", "example_id").schema.toNullable()
    token_cols = schema.add("token_pos", "integer").add("tag", "string").fieldNames()
    for name in feature_cols:
        schema.add(name, "long")
    training_tokens = annotated.mapInArrow(token_arrays.learnable_tokens, schema)
    return training_tokens.select(
        *token_cols, F.explode(F.array(*feature_cols)).alias("feature")
    )


def fit(documents: DataFrame, alpha: float = DEFAULT_ALPHA) -> Taggers:
    """Train a new tagger for every use case in one pass."""
    annotated = _token_arrays(
        repartition_by_use_case(documents), spans=F.col("entities")
    )
    partial_counts = annotated.mapInArrow(token_arrays.count_features, _COUNTS_SCHEMA)
    counts = partial_counts.groupBy(*PARAMETER_KEY).agg(F.sum("n").alias("n"))
    parameters = counts.withColumns({"alpha": F.lit(alpha), "correction": F.lit(0.0)})
    return Taggers(build_profiles(documents), parameters)


def merge_with_saved(saved: Taggers, fitted: Taggers) -> Taggers:
    """Merge newly fitted taggers with the saved profiles and parameters of the same use cases."""
    saved_profiles = saved.profiles.select(
        "use_case_id", F.struct("*").alias("earlier")
    )
    saved_labels = or_empty("earlier.labels")
    profiles = (
        fitted.profiles.join(saved_profiles, "use_case_id", "left")
        .withColumns(
            {
                "labels": F.sort_array(F.array_union("labels", saved_labels)),
                "new_labels": F.array_except("labels", saved_labels),
                "examples_seen": F.col("examples_seen")
                + F.zeroifnull("earlier.examples_seen"),
                "runs": F.col("runs") + F.zeroifnull("earlier.runs"),
                "pretrained": F.col("earlier.pretrained").eqNullSafe(True),
            }
        )
        .drop("earlier")
    )
    retrained_ids = fitted.profiles.select("use_case_id")
    parameters = (
        join_summary(
            saved.parameters, retrained_ids, "use_case_id", "semi", spread_by="feature"
        )
        .unionByName(fitted.parameters)
        .groupBy(*PARAMETER_KEY)
        .agg(*parameter_merge_aggregates())
    )
    return Taggers(profiles, parameters, saved.base)


def parameter_merge_aggregates(step: Column | float = 0.0) -> list[Column]:
    """Return aggregates that merge a parameter's rows and add ``step`` to its correction."""
    correction = F.sum("correction") + step
    return [
        F.sum("n").alias("n"),
        F.max("alpha").alias("alpha"),
        correction.alias("correction"),
    ]


def _base_parameter_provider(
    taggers: Taggers,
) -> Callable[[DataFrame], DataFrame] | None:
    if taggers.base is None:
        return None
    pretrained = taggers.profiles.filter("pretrained").select("use_case_id")
    params = join_summary(
        taggers.parameters, pretrained, "use_case_id", "semi", spread_by="feature"
    )
    return partial(taggers.base.lend, parameters=params)


def apply_to_blocks(
    texts: DataFrame,
    taggers: Taggers,
    block_fn: Callable[[block_math.Block], pa.Table],
    schema: StructType | str,
    num_settings: int = 1,
    **extra_cols: Column,
) -> DataFrame:
    """Apply ``block_fn`` to every block of texts and return its output rows with ``schema``.

    A block contains its texts' slots and token sizes, plus ``extra_cols``. Annotations passed as
    ``spans`` are converted to per-token ``tags``. ``num_settings`` is the number of settings under
    which ``block_fn`` scores each token.
    """
    map_blocks = block_math.map_blocks
    prepare_batch = token_arrays.completed

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return map_blocks(map(prepare_batch, batches), block_fn, num_settings)

    colocated = colocate_with_parameters(
        texts, taggers.parameters, _base_parameter_provider(taggers)
    )
    # Spark takes quadratic time to transfer consecutive null arrays to Python, so use empty arrays.
    inputs = _token_arrays(colocated, parameters=or_empty("parameters"), **extra_cols)
    return inputs.mapInArrow(process_batches, schema)


def mean_losses(block_losses: DataFrame) -> DataFrame:
    """Compute the mean token ``loss`` per use case and ``setting`` (the index into ``losses``)."""
    return (
        block_losses.select(
            "use_case_id", "tokens", F.posexplode("losses").alias("setting", "sum")
        )
        .groupBy("use_case_id", "setting")
        .agg(F.try_divide(F.sum("sum"), F.sum("tokens")).alias("loss"))
    )


def _with_span_texts(hypotheses: Column, text: Column) -> Column:
    """Return the hypotheses with each span's text added."""

    def add_span_texts(slicer: Slicer) -> Column:
        return F.transform(
            hypotheses,
            lambda h: h.withField("entities", spans_to_entities(h.entities, slicer)),
        )

    return with_slicer(text, add_span_texts)


def _decode(texts: DataFrame, taggers: Taggers, **search_options) -> DataFrame:
    decode = partial(block_math.decode, **search_options)
    schema = StructType().add("text", texts.schema.toNullable())
    schema = schema.add("hypotheses", DataType.fromDDL(TAGGINGS_TYPE))
    decoded = apply_to_blocks(
        texts, taggers, decode, schema, text=F.struct(*texts.columns)
    )
    hypotheses = _with_span_texts(F.col("hypotheses"), F.col("text.sentence"))
    return decoded.select("text.*", hypotheses.alias("hypotheses"))


def predict_hypotheses(
    texts: DataFrame,
    taggers: Taggers,
    width: int = BEAM_WIDTH,
    density: float = BEAM_DENSITY,
) -> DataFrame:
    """Add ``hypotheses``, the exact top ``width`` tag sequences as (score, entities), best first.

    Scores are probabilities normalized over all valid sequences, so they are independent of
    ``width``. ``texts`` needs an example_id and a non-null use_case_id and sentence. A text without
    tokens, or whose use case has no tagger, gets one hypothesis without entities.
    """
    return _decode(texts, taggers, width=width, density=density)


def predict_best_hypothesis(texts: DataFrame, taggers: Taggers) -> DataFrame:
    """Like ``predict_hypotheses``, but decode only the best hypothesis and skip scoring it."""
    return _decode(texts, taggers, width=1, density=1.0, scored=False)


def tag(texts: DataFrame, taggers: Taggers) -> DataFrame:
    """Set each text's ``entities`` from its best hypothesis."""
    tagged = predict_best_hypothesis(texts.drop("entities"), taggers)
    return tagged.withColumn("entities", F.col("hypotheses")[0].entities).drop(
        "hypotheses"
    )
