"""Helpers for a prediction's ``beams`` column: a text's tagging hypotheses and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.arrays import or_empty
from sortroom.functions.spans import make_entity, span

VALIDATION_ERRORS = ("bad_score", "bad_lists", "null_fields")


def first_validation_error(beam: Column) -> Column:
    """Return a beam's first validation error, or null if it is valid."""
    is_valid_score = beam.score.between(0.0, 1.0)
    sizes_match = F.array_size(beam.ents) == F.array_size(beam.locs)
    has_null_ent_field = F.exists(
        beam.ents, lambda e: e.ent_text.isNull() | e.label.isNull()
    )
    has_null_offset = F.exists(
        beam.locs, lambda s: s.start_pos.isNull() | s.end_pos.isNull()
    )
    return (
        F.when(~is_valid_score.eqNullSafe(True), "bad_score")
        .when(~sizes_match.eqNullSafe(True), "bad_lists")
        .when(has_null_ent_field | has_null_offset, "null_fields")
    )


def is_valid_and_meets_threshold(beam: Column, threshold: Column) -> Column:
    """Return whether a beam is valid and scores at least ``threshold``."""
    return (beam.score >= threshold) & first_validation_error(beam).isNull()


def extract_beam_entities(beam: Column, **extras: Column) -> Column:
    """Extract the entities of a valid beam, adding ``extras`` as fields on each."""

    def to_entity(ent: Column, loc: Column) -> Column:
        return make_entity(
            ent.ent_text, ent.label, loc.start_pos, loc.end_pos, **extras
        )

    return F.zip_with(beam.ents, beam.locs, to_entity)


def _beam_to_hypothesis(beam: Column, position: Column) -> Column:
    entities = extract_beam_entities(beam).alias("entities")
    return F.struct(position.alias("beam_pos"), beam.score.alias("score"), entities)


def filter_hypotheses(beams: Column, threshold: Column) -> Column:
    """Return the valid hypotheses that score at least ``threshold``, in stored order.

    Each is a (beam_pos, score, entities) struct.
    """

    def hypothesis_or_null(beam: Column, position: Column) -> Column:
        return F.when(
            is_valid_and_meets_threshold(beam, threshold),
            _beam_to_hypothesis(beam, position),
        )

    return or_empty(F.array_compact(F.transform(beams, hypothesis_or_null)))


def ranked_hypotheses(beams: Column, top_k: int | None = None) -> Column:
    """Return the ``top_k`` valid hypotheses (default: all) by descending score, then stored order."""

    def sort_key(beam: Column, position: Column) -> Column:
        return F.when(
            first_validation_error(beam).isNull(),
            F.struct(-beam.score, position.alias("beam_pos")),
        )

    ranked_positions = F.sort_array(F.array_compact(F.transform(beams, sort_key)))[
        "beam_pos"
    ]
    top_positions = (
        ranked_positions if top_k is None else F.slice(ranked_positions, 1, top_k)
    )
    return or_empty(
        F.transform(
            top_positions,
            lambda position: _beam_to_hypothesis(beams[position], position),
        )
    )


def best_score(beams: Column) -> Column:
    """Return the highest score among valid beams, or null if there are none."""
    return F.array_max(
        F.transform(
            beams,
            lambda beam: F.when(first_validation_error(beam).isNull(), beam.score),
        )
    )


def to_beams(hypotheses: Column) -> Column:
    """Convert (score, entities) hypotheses to the stored (score, ents, locs) schema."""

    def to_ent(e: Column) -> Column:
        return F.struct(e.ent_text.alias("ent_text"), e.label.alias("label"))

    def to_beam(hypothesis: Column) -> Column:
        locs = F.transform(
            hypothesis.entities, lambda e: span(e.start_pos, e.end_pos, e.label)
        )
        return F.struct(
            hypothesis.score.alias("score"),
            F.transform(hypothesis.entities, to_ent).alias("ents"),
            locs.alias("locs"),
        )

    return F.transform(hypotheses, to_beam)
