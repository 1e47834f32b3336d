"""Text cleaning and tokenization. Offsets are 0-based code point indices, end exclusive."""

from __future__ import annotations

import codecs
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroom.functions.arrays import bind, end_offsets

_SPACE = r"\p{IsWhite_Space}"
# The code points matched by _SPACE.
SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WORD = r"[\p{L}\p{N}\p{M}_]"
_TERM = r"[\p{L}\p{N}_]{2,}"
_TOKEN = rf"{_WORD}++|[^{_SPACE}]"
# Up to this many bytes, scanning a text for a slice is cheaper than decoding the slice.
_SHORT_TEXT_THRESHOLD = 1024

# Maps (start, end) offsets to the substring in [start, end).
Slicer = Callable[[Column, Column], Column]


def _normalise(text: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(text), "[\n\r'\"]", "")
    return F.regexp_replace(cleaned, "[0-9]", "digit")


def clean_text(text: Column) -> Column:
    """Lowercase, remove line breaks and ASCII quotes, replace each digit with 'digit' and trim."""
    return F.regexp_replace(
        _normalise(text), rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", ""
    )


def terms(text: Column) -> Column:
    """Extract normalised runs of two or more letters, numbers or underscores, keeping duplicates."""
    return F.regexp_extract_all(_normalise(text), F.lit(_TERM), 0)


def tokens(text: Column) -> Column:
    """Tokenize text into words and individual non-word, non-whitespace characters."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def tokenize_with_whitespace(text: Column) -> Column:
    """Tokenize text, keeping each token's leading whitespace so cumulative lengths give offsets."""
    return F.regexp_extract_all(text, F.lit(rf"\G{_SPACE}*+(?:{_TOKEN})"), 0)


def token_ends(text: Column) -> Column:
    """Return the end offset of each token."""
    return end_offsets(tokenize_with_whitespace(text))


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) for use with ``slice_text``.

    Slicing a regular string scans all of it, which is quadratic for long texts with many spans.
    """
    return F.encode(text, "UTF-32")


def slice_text(wide: Column, start: Column, end: Column) -> Column:
    """Return the substring in ``[start, end)`` of a text encoded by ``to_fixed_width``."""
    slice_bytes = F.substring(wide, 4 * start + 1, 4 * (end - start))
    # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Evaluate ``body`` with the cheapest ``Slicer`` for repeatedly slicing ``text``."""
    substring_result = body(
        lambda start, end: F.substring(text, start + 1, end - start)
    )
    fixed_width_result = bind(
        to_fixed_width(text), lambda wide: body(partial(slice_text, wide))
    )
    use_substring = (F.octet_length(text) <= _SHORT_TEXT_THRESHOLD) & F.is_valid_utf8(
        text
    )
    return F.when(use_substring, substring_result).otherwise(fixed_width_result)


def fixed_width_length(wide: Column) -> Column:
    """Return the number of characters in a text encoded by ``to_fixed_width``."""
    return F.shiftright(F.octet_length(wide), 2)


def _chars_around(wide: Column, offset: Column) -> Column:
    return slice_text(wide, F.greatest(offset - 1, F.lit(0)), offset + 1)


def is_inside_word(wide: Column, offset: Column) -> Column:
    """Return whether ``offset`` falls inside a word of a fixed-width text."""
    return _chars_around(wide, offset).rlike(rf"{_WORD}{{2}}")


def starts_token(wide: Column, offset: Column) -> Column:
    """Return whether the character at ``offset`` in a fixed-width text starts a token."""
    return ~_chars_around(wide, offset).rlike(rf"{_SPACE}\z|{_WORD}{{2}}")


def ends_token(wide: Column, offset: Column) -> Column:
    """Return whether the character just before ``offset`` in a fixed-width text ends a token."""
    return ~_chars_around(wide, offset).rlike(rf"\A{_SPACE}|{_WORD}{{2}}")


def word_shape(token: Column) -> Column:
    """Return a token's word shape, e.g. 'Xx' for 'Monday' and 'XXddd' for 'AB123'."""
    uppercase_masked = F.regexp_replace(token, r"\p{Lu}", "X")
    letters_masked = F.regexp_replace(uppercase_masked, r"[\p{Ll}\p{Lo}\p{M}]+", "x")
    return F.regexp_replace(letters_masked, r"\p{N}", "d")
