"""Detect license notices in text by patience alignment against templates.

Words that occur exactly once in both a passage and the template are anchors. The longest common
subsequence of anchors is aligned first, then the gaps between them are aligned recursively.
Coverage is the fraction of template words that are aligned. Matching therefore tolerates inserted
names, changed words, line wrapping and comment markers, but rejects the same words in a different
order.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sortroom.llm.buffers import set_default_arrow_batch_size
from sortroom.llm.columns import nondeterministic_arrow_udf, sanitize_text
from sortroom.llm.license_templates import TEMPLATES, LicenseTemplate

_MATCHES_SCHEMA = (
    "array<struct<license string, coverage double, start_pos int, end_pos int>>"
)
_MATCH_FIELDS = [
    ("license", pa.string()),
    ("coverage", pa.float64()),
    ("start_pos", pa.int32()),
    ("end_pos", pa.int32()),
]
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_SPELLING_VARIANTS = {"licence": "license", "licenced": "licensed", "v": "version"}
# In "SPDX-License-Identifier: A OR B", the operator is replaced with the tag so B matches like A.
_SPDX_TAG = "SPDX-License-Identifier"
_SPDX_TAG_LINE = re.compile(rf"{_SPDX_TAG}:[^\r\n]*", re.IGNORECASE)
_SPDX_OPERATOR = re.compile(r"(?<=[\s)])(?:AND|OR)(?=[\s(])", re.IGNORECASE)


class _CompiledTemplate(NamedTuple):
    license: str
    words: list[str]
    cues: list[int]
    key_words: frozenset[str]
    slack: int
    least_aligned: int


class _Match(NamedTuple):
    merit: int
    license: str
    coverage: float
    first_word: int
    last_word: int
    cue_word: int
    needs_slack: bool


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_coverage: float = 0.75,
    text_column: str = "text",
    matches_column: str = "licenses",
) -> DataFrame:
    """Add a column of the license notices found anywhere in each text, ordered by position.

    Each notice has a ``license``, a ``coverage``, and ``start_pos`` and ``end_pos`` in code points.
    Case and punctuation are ignored. Overlapping matches are resolved by highest score (aligned
    minus missed words), then shortest span, then license name. A match that needs its template's
    slack never displaces a different notice. An SPDX expression yields one notice per license.
    Null or empty text has no notices. Rows are processed independently, so duplicates are kept.
    An existing ``matches_column`` is overwritten; all other columns are preserved.
    """
    set_default_arrow_batch_size(documents.sparkSession)
    compiled = [_compile_template(template, min_coverage) for template in templates]
    cue_words = {template.words[cue] for template in compiled for cue in template.cues}
    cue_words |= {
        variant
        for variant, canonical in _SPELLING_VARIANTS.items()
        if canonical in cue_words
    }
    cue_pattern = "|".join(map(re.escape, sorted(cue_words)))

    @nondeterministic_arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        # Most texts contain no cue word, so prefilter in Arrow to avoid tokenizing them.
        has_cue = pc.match_substring_regex(
            texts, f"(?i)(^|[^a-z])({cue_pattern})([^a-z]|$)"
        ).to_pylist()
        notices = [
            _find_notices(text.as_py(), compiled, cue_words) if is_candidate else []
            for text, is_candidate in zip(texts, has_cue)
        ]
        return pa.array(notices, pa.list_(pa.struct(_MATCH_FIELDS)))

    return documents.withColumn(matches_column, scan(sanitize_text(text_column)))


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the (text, template) index pairs of aligned words, ascending in both."""
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        if not text_range or not template_range:
            continue
        text_positions, template_positions = _unique_word_positions(
            text, text_range
        ), _unique_word_positions(template, template_range)
        anchors = longest_increasing_subsequence(
            [
                (pos, template_positions[word])
                for word, pos in text_positions.items()
                if word in template_positions
            ]
        )
        if not anchors:
            # No unique word is shared, so fall back to equal words at either edge of the gap.
            edges = [(text_range[edge], template_range[edge]) for edge in (0, -1)]
            anchors = [(i, j) for i, j in edges if text[i] == template[j]][:1]
        if anchors:
            aligned += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in zip(bounds, bounds[1:])
            ]
    return sorted(aligned)


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], index_range: range) -> dict[str, int]:
    positions = {}
    for pos in index_range:
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}


def _tokenize(text: str) -> list[str]:
    normalized = (word.lower().removesuffix(".0") for word in _WORD.findall(text))
    return [_SPELLING_VARIANTS.get(word, word) for word in normalized]


def _expand_spdx_expressions(text: str) -> str:
    return _SPDX_TAG_LINE.sub(lambda line: _SPDX_OPERATOR.sub(_SPDX_TAG, line[0]), text)


def _word_spans(text: str) -> list[tuple[int, int]]:
    """Return each word's character span. Words of an inserted SPDX tag use the operator's span."""
    lines = _SPDX_TAG_LINE.finditer(text)
    tag_length = len(_tokenize(_SPDX_TAG))
    operator_spans = {
        match.span()
        for line in lines
        for match in _SPDX_OPERATOR.finditer(text, *line.span())
    }
    spans = (word.span() for word in _WORD.finditer(text))
    return [
        span
        for span in spans
        for _ in range(tag_length if span in operator_spans else 1)
    ]


def _compile_template(
    template: LicenseTemplate, min_coverage: float
) -> _CompiledTemplate:
    """Tokenize a template and select its cues: positions of which any match aligns at least one.

    If the template has keywords, the first is a sufficient cue. Otherwise it needs one more cue
    than the number of words a match may miss, using the longest words as a proxy for the rarest.
    """
    words = _tokenize(template.text)
    keywords = _tokenize(template.key_words)
    if (
        not words
        or (keywords and words.count(keywords[0]) != 1)
        or not set(keywords) <= set(words)
    ):
        raise ValueError(
            f"{template.license}: key words must be in the text, the first just once"
        )
    size = len(words)
    min_aligned = sum(aligned / size < min_coverage for aligned in range(size + 1))
    longest = sorted(range(size), key=lambda pos: -len(words[pos]))[
        : size - min_aligned + 1
    ]
    cues = [words.index(keywords[0])] if keywords else longest
    # Try words that are unique in the template first, since their position is unambiguous.
    cues.sort(key=lambda pos: words.count(words[pos]))
    return _CompiledTemplate(
        template.license, words, cues, frozenset(keywords), template.slack, min_aligned
    )


def _max_passage_length(word_count: int, slack: int) -> int:
    """Return the maximum length, in words, of a passage matching ``word_count`` template words."""
    return word_count + max((word_count + 1) // 2, slack)


def _align_outwards(
    passage: list[str], expected: list[str], keywords: frozenset[str]
) -> list[int]:
    """Return the aligned positions on one side of a cue, given words ordered from the cue outwards.

    The window grows incrementally, since a repeated word further out can invalidate an anchor.
    """
    best = []
    extended_lengths = (
        pos + 1
        for pos in range(len(expected), len(passage))
        if passage[pos] in expected
    )
    for length in (len(expected), *extended_lengths):
        aligned = [i for i, _ in patience_alignment(passage[:length], expected)]
        best = max(
            best,
            aligned,
            key=lambda indexes: (
                len(keywords & {passage[i] for i in indexes}),
                len(indexes),
            ),
        )
        if len(best) == len(expected):
            break
    return best


def _align_at_anchor(
    words: list[str], pos: int, template: _CompiledTemplate, cue: int, slack: int
) -> list[int]:
    """Return the aligned positions with ``cue`` anchored at ``pos``, or [] if there is no match."""
    before = template.words[:cue][::-1]
    after = template.words[cue + 1 :]
    keywords = template.key_words
    left = words[max(0, pos - _max_passage_length(len(before), slack)) : pos][::-1]
    right = words[pos + 1 : pos + 1 + _max_passage_length(len(after), slack)]
    if not _could_match({*left, words[pos], *right}, template):
        return []
    aligned = [pos - 1 - i for i in reversed(_align_outwards(left, before, keywords))]
    aligned += [pos, *(pos + 1 + i for i in _align_outwards(right, after, keywords))]
    is_match = len(aligned) >= template.least_aligned and keywords <= {
        words[i] for i in aligned
    }
    return aligned if is_match else []


def _could_match(vocabulary: set[str], template: _CompiledTemplate) -> bool:
    """Return whether these words could satisfy the template, ignoring order."""
    return (
        template.key_words <= vocabulary
        and sum(map(vocabulary.__contains__, template.words)) >= template.least_aligned
    )


def _find_matches(
    words: list[str], cue_positions: dict[str, list[int]], template: _CompiledTemplate
) -> Iterator[_Match]:
    """Align the template around each cue occurrence not yet matched, with and without slack."""
    size = len(template.words)
    for slack in {0, template.slack}:
        matched = set()
        for cue in template.cues:
            for pos in cue_positions[template.words[cue]]:
                if pos not in matched and (
                    aligned := _align_at_anchor(words, pos, template, cue, slack)
                ):
                    matched.update(aligned)
                    score = 2 * len(aligned) - size
                    coverage = len(aligned) / size
                    yield _Match(
                        score,
                        template.license,
                        coverage,
                        aligned[0],
                        aligned[-1],
                        pos,
                        slack > 0,
                    )


def _precedence(match: _Match) -> tuple:
    length = match.last_word - match.first_word
    return match.needs_slack, -match.merit, length, match.license, match.first_word


def _is_better_match(match: _Match, other: _Match) -> bool:
    """Return whether ``match`` covers the same notice as ``other`` with a higher score."""
    is_inside = other.first_word <= match.cue_word <= other.last_word
    return is_inside and match.license == other.license and match.merit > other.merit


def _find_notices(
    text: str, templates: list[_CompiledTemplate], cue_words: set[str]
) -> list[tuple]:
    words = _tokenize(_expand_spdx_expressions(text))
    cue_positions = defaultdict(list)
    for pos, word in enumerate(words):
        if word in cue_words:
            cue_positions[word].append(pos)
    vocabulary = set(words)
    candidates = (
        m
        for t in templates
        if _could_match(vocabulary, t)
        for m in _find_matches(words, cue_positions, t)
    )
    selected, match_by_pos = set(), [None] * len(words)
    for match in sorted(candidates, key=_precedence):
        span = slice(match.first_word, match.last_word + 1)
        overlapping = selected.intersection(match_by_pos[span])
        if all(_is_better_match(match, other) for other in overlapping):
            match_by_pos[span] = [match] * (span.stop - span.start)
            selected -= overlapping
            selected.add(match)
    spans = _word_spans(text) if selected else []
    return [
        (
            match.license,
            match.coverage,
            spans[match.first_word][0],
            spans[match.last_word][1],
        )
        for match in sorted(selected, key=lambda match: match.first_word)
    ]
