"""Convert annotated character spans to per-token tags using row-level expressions.

The text is split into segments inside and between spans. Each segment's token count gives the length
of a run of tags, so the work is done per span, with no token-to-span comparisons.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.arrays import bind
from sortroom.functions.spans import alignment_flags, is_misaligned
from sortroom.functions.text import (
    is_inside_word,
    to_fixed_width,
    slice_text,
    tokens,
    fixed_width_length,
)

OUTSIDE = "O"
UNUSABLE = "-"

# Maps a span (with its alignment flags) and its token count to an array of tags.
SpanTags = Callable[[Column, Column], Column]


def _tag_runs(wide: Column, spans: Column, ends: Column, span_tags: SpanTags) -> Column:
    """Tag a fixed-width text, given ``spans`` sorted by start and separately sorted ``ends``.

    Pairing the sorted starts and ends covers the same characters as the original spans. Only
    overlapping spans can be mispaired, and those are unusable anyway.
    """

    def count_tokens(start: Column, end: Column) -> Column:
        return F.size(tokens(slice_text(wide, start, end)))

    def count_full_tokens(start: Column, end: Column) -> Column:
        """Count tokens entirely between two offsets; negative if both are inside the same word."""
        num_partial = is_inside_word(wide, start).cast("int") + is_inside_word(
            wide, end
        ).cast("int")
        return count_tokens(start, end) - num_partial

    def previous_end(i: Column) -> Column:
        return F.zeroifnull(F.get(ends, i - 1))

    def tag_gap_and_span(span: Column, i: Column) -> Column:
        start = F.greatest(span.start_pos, previous_end(i))

        def build_tags(gap_size: Column) -> Column:
            span_size = count_tokens(start, ends[i]) - (gap_size < 0).cast("int")
            return F.concat(
                F.array_repeat(F.lit(OUTSIDE), gap_size), span_tags(span, span_size)
            )

        return bind(count_full_tokens(previous_end(i), start), build_tags)

    trailing_tags = F.array_repeat(
        F.lit(OUTSIDE),
        count_full_tokens(previous_end(F.size(ends)), fixed_width_length(wide)),
    )
    return F.concat(F.flatten(F.transform(spans, tag_gap_and_span)), trailing_tags)


def _tags(entities: Column, text: Column, span_tags: SpanTags) -> Column:
    def tag_text(wide: Column) -> Column:
        def tag_from_spans(spans: Column) -> Column:
            ends = F.sort_array(spans["end_pos"])
            return bind(
                ends, lambda sorted_ends: _tag_runs(wide, spans, sorted_ends, span_tags)
            )

        return bind(alignment_flags(entities, wide), tag_from_spans)

    return bind(to_fixed_width(text), tag_text)


def _repeat_tag(prefix: str, span: Column, count: Column | int = 1) -> Column:
    return F.array_repeat(F.concat(F.lit(f"{prefix}-"), span.label), count)


def biluo_tags(entities: Column, text: Column) -> Column:
    """Return each token's BILUO tag, using ``O`` outside spans and ``-`` in misaligned spans."""

    def span_tags(span: Column, count: Column) -> Column:
        return (
            F.when(is_misaligned(span), F.array_repeat(F.lit(UNUSABLE), count))
            .when(count == 1, _repeat_tag("U", span))
            .otherwise(
                F.concat(
                    _repeat_tag("B", span),
                    _repeat_tag("I", span, count - 2),
                    _repeat_tag("L", span),
                )
            )
        )

    return _tags(entities, text, span_tags)


def bio_tags(entities: Column, text: Column) -> Column:
    """Return each token's BIO tag for training, using null in misaligned spans."""

    def span_tags(span: Column, count: Column) -> Column:
        null_tags = F.array_repeat(F.lit(None).cast("string"), count)
        entity_tags = F.concat(
            _repeat_tag("B", span), _repeat_tag("I", span, count - 1)
        )
        return F.when(is_misaligned(span), null_tags).otherwise(entity_tags)

    return _tags(entities, text, span_tags)
