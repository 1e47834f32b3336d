"""Parse and validate spans in annotation literals like ``[(4, 9, 'Fee'), [12, 15, "Slot"]]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.arrays import bind, sorted_distinct
from sortroom.functions.text import Slicer, ends_token, starts_token

# Reserved evaluation label for anything that matches no annotation; annotators must not use it.
OTHERS = "others"

# All quantifiers are possessive, so Java matches iteratively and cannot overflow the stack.
_LABEL_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_VALUES_PATTERN = rf"([0-9]++)\s*+,\s*+([0-9]++)\s*+,\s*+({_LABEL_PATTERN})"
_TRIPLE_BODY_PATTERN = rf"\s*+{_VALUES_PATTERN}\s*+,?+\s*+"
_TRIPLE_PATTERN = rf"(?:\({_TRIPLE_BODY_PATTERN}\)|\[{_TRIPLE_BODY_PATTERN}\])"
_SPAN_LIST_PATTERN = (
    rf"(?s)\A\s*+\[\s*+(?:{_TRIPLE_PATTERN}\s*+(?:,\s*+|(?=\])))*+\]\s*+\z"
)


def span(start: Column, end: Column, label: Column) -> Column:
    """Build a labelled span struct that sorts by position."""
    return F.struct(
        start.alias("start_pos"), end.alias("end_pos"), label.alias("label")
    )


def make_entity(
    text: Column, label: Column, start: Column, end: Column, **extras: Column
) -> Column:
    """Build an entity struct from a span, the text it covers and optional extra fields."""
    fields = {
        "ent_text": text,
        "label": label,
        "start_pos": start,
        "end_pos": end,
        **extras,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def parse_spans(literal: Column) -> Column:
    """Parse an annotation literal into spans, preserving order, or return null if it is malformed.

    Offsets that overflow an int become null.
    """

    def to_span(triple: Column) -> Column:
        label = F.regexp_replace(triple["label"], r"(?s)\\(.)|\A.|.\z", "$1")
        return span(
            triple["start"].try_cast("int"), triple["end"].try_cast("int"), label
        )

    columns = [
        F.regexp_extract_all(literal, F.lit(f"(?s){_VALUES_PATTERN}"), group).alias(
            name
        )
        for group, name in enumerate(("start", "end", "label"), start=1)
    ]
    return F.when(
        literal.rlike(_SPAN_LIST_PATTERN), F.transform(F.arrays_zip(*columns), to_span)
    )


def spans_in_bounds(spans: Column, text: Column) -> Column:
    """Return whether every span has positive length and lies within the text."""

    def all_in_bounds(length: Column) -> Column:
        return F.forall(
            spans, lambda s: (s.start_pos < s.end_pos) & (s.end_pos <= length)
        )

    return F.coalesce(bind(F.length(text), all_in_bounds), F.lit(False))


def spans_to_entities(spans: Column, slicer: Slicer) -> Column:
    """Convert spans to entities, extracting their text with ``slicer``."""

    def to_entity(s: Column) -> Column:
        return make_entity(
            slicer(s.start_pos, s.end_pos), s.label, s.start_pos, s.end_pos
        )

    return F.transform(spans, to_entity)


def span_keys(entities: Column) -> Column:
    """Return distinct entity spans as sorted string keys, which Spark's set functions can hash."""
    keys = F.transform(
        entities, lambda e: F.concat_ws(":", e.start_pos, e.end_pos, e.label)
    )
    return F.sort_array(F.array_distinct(keys))


def alignment_flags(entities: Column, wide: Column) -> Column:
    """Return sorted, distinct spans with ``bad_start``, ``bad_end`` and ``overlapping`` flags.

    ``wide`` is the precomputed result of ``to_fixed_width``. With spans sorted by start and end
    offsets sorted separately, a span overlaps none of its i predecessors if and only if the i-th
    smallest end is at or before its start. This avoids pairwise comparisons.
    """

    def flag_spans(spans: Column) -> Column:
        def add_flags(s: Column, i: Column, ends: Column) -> Column:
            overlaps_earlier = F.get(ends, i - 1) > s.start_pos
            overlaps_later = F.get(spans, i + 1).start_pos < s.end_pos
            return F.struct(
                *(s[name].alias(name) for name in ("start_pos", "end_pos", "label")),
                (~starts_token(wide, s.start_pos)).alias("bad_start"),
                (~ends_token(wide, s.end_pos)).alias("bad_end"),
                F.coalesce(overlaps_earlier | overlaps_later, F.lit(False)).alias(
                    "overlapping"
                ),
            )

        sorted_ends = F.sort_array(spans["end_pos"])
        return bind(
            sorted_ends,
            lambda ends: F.transform(spans, lambda s, i: add_flags(s, i, ends)),
        )

    spans = F.transform(entities, lambda e: span(e.start_pos, e.end_pos, e.label))
    return bind(sorted_distinct(spans), flag_spans)


def is_misaligned(flagged: Column) -> Column:
    """Return whether a span has any ``alignment_flags`` set, making it unusable for tagging."""
    return flagged.bad_start | flagged.bad_end | flagged.overlapping
