"""Predict the toxicity severity of texts with ordinal regression on term features.

A text's terms are its lower-cased words and their four- to seven-character prefixes, so inflected
forms share features. A term that occurs n times has the value log2(1 + n). Values are not
normalised by text length and weights are non-negative, so adding clean text cannot lower a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroom.llm import buffers
from sortroom.llm.columns import (
    nondeterministic_arrow_udf,
    sanitize_text,
    expand_struct,
)
from sortroom.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal

_STEM_LENGTHS = (4, 5, 6, 7)
# A candidate term must meet both a minimum lift (its rate in abusive texts relative to clean ones)
# and a minimum log-likelihood ratio.
_MIN_LIFT = 4.0
_MIN_EVIDENCE = 6.0
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with one weight per term and ascending grade thresholds. Grade 0 is clean."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    grade_column: str = "grade",
    flag_grades: int | None = None,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    penalty: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on the documents that have a non-negative integer grade in ``labels``.

    For binary labels, ``flag_grades`` bins the flagged texts into up to that many equal-sized
    grades, using their scores from an initial binary fit.

    Training uses at most ``max_examples`` labels, sampled by a hash of the id. Spark selects the
    ``max_terms`` terms most strongly associated with abuse, and only their counts are collected to
    the driver. Null or negative grades and null ids are ignored, and duplicate ids keep their
    highest grade. If there are no abusive examples, the model classifies every text as clean.
    """
    buffers.set_default_arrow_batch_size(documents.sparkSession)
    grade_labels = labels.select(
        F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")
    )
    grade_labels = (
        grade_labels.filter("id IS NOT NULL AND grade >= 0")
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
    )
    sampled_labels = grade_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    examples = texts.join(F.broadcast(sampled_labels), "id")
    terms = _select_informative_terms(examples, max_terms)
    counts, grades = _collect_counts(examples, terms)
    if not grades.any():
        return ToxicityModel((), (), ())
    if flag_grades:
        grades = _flags_to_grades(counts, grades > 0, flag_grades, penalty)
    weights, thresholds = fit_ordinal(_features(counts), grades, penalty)
    is_active = weights > 0
    return ToxicityModel(
        tuple(terms.filter(is_active).to_pylist()),
        tuple(weights[is_active].tolist()),
        tuple(thresholds.tolist()),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    cutoff: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Score each text in full and add the model's predictions as columns.

    ``severity`` is the expected grade and ``grade`` is the median. ``p_toxic`` is the probability
    of a grade above 0, and ``toxic`` is true if it exceeds ``cutoff``. A null or empty text is
    scored as a text with no known terms. Rows are scored independently and duplicates are kept.
    Existing columns with these four names are overwritten; all others are preserved.
    """
    buffers.set_default_arrow_batch_size(documents.sparkSession)
    terms = pa.array(model.terms, pa.large_string())
    weights = np.array(model.weights)
    thresholds = np.array(model.thresholds)

    @nondeterministic_arrow_udf(
        "severity double, grade int, p_toxic double, toxic boolean"
    )
    def predict_udf(texts: pa.Array) -> pa.Array:
        slices = buffers.slices_by_bytes(texts)
        scores = [
            _features(count_terms(texts[chunk], terms)[0]).times(weights)
            for chunk in slices
        ]
        p_above = exceedance_probabilities(np.concatenate([[], *scores]), thresholds)
        p_toxic = p_above.max(axis=1, initial=0.0)
        fields = [
            p_above.sum(axis=1),
            (p_above > 0.5).sum(axis=1, dtype=np.int32),
            p_toxic,
            p_toxic > cutoff,
        ]
        return pa.StructArray.from_arrays(
            fields, ["severity", "grade", "p_toxic", "toxic"]
        )

    return expand_struct(documents, predict_udf(sanitize_text(text_column)))


def count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return sparse document-term counts and the vocabulary, inferred if ``terms`` is None."""
    data, offsets = buffers.flatten_strings(texts)
    cleaned = buffers.unflatten_strings(_PUNCTUATION_TO_SPACE[data], offsets).view(
        pa.large_string()
    )
    tokens = pc.utf8_split_whitespace(cleaned)
    rows = pc.list_parent_indices(tokens).to_numpy()
    encoded_tokens = tokens.flatten().dictionary_encode()
    forms = _words_and_stems(encoded_tokens.dictionary)
    if terms is None:
        encoded_forms = forms.dictionary_encode()
        terms = encoded_forms.dictionary
        term_ids = encoded_forms.indices
    else:
        term_ids = pc.index_in(forms, value_set=terms)
    term_ids = term_ids.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
    word_ids = encoded_tokens.indices.to_numpy()
    num_columns = max(1, len(terms))
    in_vocab = np.flatnonzero((term_ids >= 0).any(axis=0)[word_ids])
    columns = term_ids[:, word_ids[in_vocab]]
    flat_indices, counts = np.unique(
        (rows[in_vocab] * num_columns + columns)[columns >= 0], return_counts=True
    )
    return (
        SparseRows(
            *np.divmod(flat_indices, num_columns), counts, (len(texts), len(terms))
        ),
        terms,
    )


def _words_and_stems(tokens: pa.Array) -> pa.Array:
    """Return all words, suffixed with ".", then their stems of each length (null if too short)."""
    words = pc.utf8_lower(pc.replace_substring_regex(tokens, r"[^\pL\pM\pN]+", ""))
    lengths, end_marker, separator = pc.utf8_length(words), *pa.array(
        [".", ""], words.type
    )
    forms = {1: pc.binary_join_element_wise(words, end_marker, separator)}
    forms |= {
        length: pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS
    }
    return pa.concat_arrays(
        [
            pc.if_else(pc.greater_equal(lengths, min_length), form, None)
            for min_length, form in forms.items()
        ]
    )


def _features(counts: SparseRows) -> SparseRows:
    return counts._replace(values=np.log2(1 + counts.values))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in abusive and clean texts, per batch slice."""
    for batch in batches:
        for chunk in buffers.slices_by_bytes(batch["text"]):
            counts, terms = count_terms(batch["text"][chunk])
            is_abusive = batch["grade"][chunk].to_numpy()[counts.rows] > 0
            abusive, clean = (
                np.bincount(counts.columns[mask], minlength=len(terms))
                for mask in (is_abusive, ~is_abusive)
            )
            yield pa.record_batch(
                {"term": terms.cast(pa.string()), "abusive": abusive, "clean": clean}
            )


def _select_informative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    abusive_rate = examples.agg(F.avg((F.col("grade") > 0).cast("double"))).first()[0]
    if not abusive_rate or abusive_rate == 1:
        return pa.array([], pa.large_string())
    partial_counts = examples.select("text", "grade").mapInArrow(
        _count_document_frequencies, "term string, abusive long, clean long"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("abusive").alias("a"), F.sum("clean").alias("c")
    )
    abusive = F.col("a")
    clean = F.col("c")
    total = F.col("a") + F.col("c")
    log_likelihood_ratio = abusive * F.log(abusive / (total * abusive_rate))
    log_likelihood_ratio += clean * F.log(
        F.greatest(clean, F.lit(1)) / (total * (1 - abusive_rate))
    )
    meets_min_lift = abusive / abusive_rate >= _MIN_LIFT * clean / (1 - abusive_rate)
    candidates = totals.filter(meets_min_lift & (log_likelihood_ratio >= _MIN_EVIDENCE))
    top_terms = (
        candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term")
    )
    return pa.array(sorted(row.term for row in top_terms.collect()), pa.large_string())


def _collect_counts(
    examples: DataFrame, terms: pa.Array
) -> tuple[SparseRows, np.ndarray]:
    """Collect the examples' term counts and grades, deduplicated and sorted by id."""

    @nondeterministic_arrow_udf("columns array<bigint>, counts array<bigint>")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in buffers.slices_by_bytes(texts):
            matrix, _ = count_terms(texts[chunk], terms)
            offsets = np.searchsorted(matrix.rows, np.arange(matrix.shape[0] + 1))
            fields = [
                buffers.unflatten_lists(values, offsets)
                for values in (matrix.columns, matrix.values)
            ]
            results.append(pa.StructArray.from_arrays(fields, ["columns", "counts"]))
        return pa.concat_arrays(results)

    term_counts = examples.select("id", "grade", count_terms_udf("text").alias("found"))
    term_counts = term_counts.groupBy("id", "grade").agg(F.max("found").alias("found"))
    table = term_counts.select("id", "grade", "found.*").toArrow().sort_by("id")
    columns, offsets = buffers.flatten_lists(table["columns"])
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    counts, _ = buffers.flatten_lists(table["counts"])
    return (
        SparseRows(rows, columns, counts, (len(table), len(terms))),
        table["grade"].to_numpy(),
    )


def _flags_to_grades(
    counts: SparseRows, is_flagged: np.ndarray, num_grades: int, penalty: float
) -> np.ndarray:
    weights, _ = fit_ordinal(_features(counts), is_flagged.astype(int), penalty)
    scores = _features(counts).times(weights)
    bin_edges = np.unique(
        np.quantile(
            scores[is_flagged], np.arange(1, num_grades) / num_grades, method="lower"
        )
    )
    return is_flagged * (1 + np.searchsorted(bin_edges, scores))
