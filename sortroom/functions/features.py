"""Token feature extraction for entity taggers. Changing the features invalidates saved taggers.

A *template* selects one attribute of a token, such as the previous word. Its value is hashed to a
*slot*, a 64-bit integer whose three low bits are zero. A *feature* is ``slot + template``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.arrays import bind
from sortroom.functions.text import tokens as tokens_of
from sortroom.functions.text import word_shape

# The first template is constant, so every token has this feature and its counts give tag priors.
PRIOR_FEATURE = 0
_LOOKBACK_WORDS = 3
WORD_TEMPLATES = range(1, 2 + _LOOKBACK_WORDS)
NUM_TEMPLATES = 4 + _LOOKBACK_WORDS


def _hash_slot(*values: Column) -> Column:
    return F.shiftleft(F.xxhash64(*values), 3)


def word_slots(tokens: Column) -> Column:
    """Hash each lowercased token to a slot."""
    return F.transform(tokens, lambda token: _hash_slot(F.lower(token)))


def border_slots(tokens: Column) -> Column:
    """Hash the word-shape bigram at each boundary: before every token and after the last."""
    # Tokens never contain spaces, so all shapes can be computed at once on the joined string.
    joined = F.concat(F.array_join(tokens, " "), F.lit(" "))

    def hash_bigrams(shapes: Column) -> Column:
        return F.transform(
            shapes, lambda shape, i: _hash_slot(F.get(shapes, i - 1), shape)
        )

    return bind(F.split(word_shape(joined), " "), hash_bigrams)


def template_slots(words: Column, borders: Column) -> list[Column]:
    """Return one array of per-token slots for each template.

    The templates cover the prior, the current and preceding words, and both token boundaries.
    """
    num_tokens = F.array_size(words)
    padded = F.concat(F.array_repeat(F.lit(0), _LOOKBACK_WORDS), words)
    return [
        F.array_repeat(F.lit(PRIOR_FEATURE).cast("long"), num_tokens),
        *(
            F.slice(padded, 1 + shift, num_tokens)
            for shift in range(1 + _LOOKBACK_WORDS)
        ),
        *(F.slice(borders, 1 + shift, num_tokens) for shift in (0, 1)),
    ]


def extract_features(text: Column) -> Column:
    """Return the features of all tokens in a text as a flat array, including duplicates."""

    def add_template_id(slots: Column, template_id: Column) -> Column:
        return F.transform(slots, lambda slot: slot + template_id)

    def to_features(slots: Column) -> Column:
        return F.flatten(
            F.transform(F.array(*template_slots(slots[0], slots[1])), add_template_id)
        )

    slot_arrays = bind(
        tokens_of(text),
        lambda tokens: F.array(word_slots(tokens), border_slots(tokens)),
    )
    return bind(slot_arrays, to_features)
