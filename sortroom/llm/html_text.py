"""Extract the main text of web pages using text-to-tag ratios.

Article content has a high text-to-tag ratio. Each line's ratio is smoothed with its neighbours',
and the lines are split into a high and a low cluster (Weninger, Hsu and Han, "CETR: Content
Extraction via Tag Ratios", 2010). The high-ratio lines mark the content region, which is then
expanded to its containing element so that headings and short paragraphs are not lost.

The ratio alone cannot distinguish a long notice or reader comment from an article, so text marked
up as boilerplate (menus, adverts, comments and so on) is ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sortroom.llm.buffers import set_default_arrow_batch_size
from sortroom.llm.columns import nondeterministic_arrow_udf, sanitize_text
from sortroom.llm.html_lines import (
    HEADINGS,
    ITEM_TAGS,
    TEXT_BLOCKS,
    Element,
    Line,
    parse_html_lines,
)

# Minimum fraction of the high-ratio text an element needs to be the content container. The lower
# threshold applies to landmarks and to elements that contain the page's main heading.
_MOST, _MUCH = 0.6, 0.25
_LANDMARKS = ("article", "main")


def extract_main_text(
    pages: DataFrame,
    *,
    html_column: str = "html",
    text_column: str = "text",
    sigma: float = 1.0,
) -> DataFrame:
    """Add a column with each page's main text. ``sigma`` is the smoothing width, in lines.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space. Null pages, empty pages and pages without content yield an empty string.
    Malformed markup is parsed on a best-effort basis, and pages are never truncated. Rows are
    processed independently, so duplicates are kept. An existing ``text_column`` is overwritten;
    all other columns are preserved.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    set_default_arrow_batch_size(pages.sparkSession)

    @nondeterministic_arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), sigma) for page in html], pa.string())

    return pages.withColumn(text_column, extract(sanitize_text(html_column)))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the main text of a single page."""
    lines, blocks = parse_html_lines(html)
    is_prose = _prose_mask(lines, blocks)
    if not is_prose.any():
        return ""
    char_counts = is_prose * np.array([max(1, line.unlinked) for line in lines])
    ratios = smooth(
        char_counts / np.array([max(1, line.tags) for line in lines]), sigma
    )
    # Use square roots so that one huge block does not push ordinary prose into the low cluster.
    is_high = is_prose & (np.sqrt(ratios) >= split_threshold(np.sqrt(ratios)))
    if not is_high.any():
        is_high = is_prose
    is_content = is_prose & _content_region(lines, blocks, char_counts * is_high)
    return " ".join(lines[index].text for index in np.flatnonzero(is_content))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def split_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum, using exact 2-means with the lower centroid fixed at 0."""
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1))
    ]


def _coverage_mask(elements: Iterable[Element], line_count: int) -> np.ndarray:
    deltas = np.zeros(line_count + 1, np.int64)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _make_range_sum(values: Sequence[int]) -> Callable[[Element], int]:
    prefix_sums = [0, *np.cumsum(values).tolist()]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _prose_mask(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Return a mask of the non-empty lines that are neither link lists nor boilerplate."""
    unlinked_length = _make_range_sum([line.unlinked for line in lines])
    title_count = _make_range_sum([line.block.tag == "h1" for line in lines])
    main = next((block for block in blocks if block.tag == "main"), None)
    in_article = _coverage_mask(
        (block for block in blocks if block.tag in _LANDMARKS), len(lines) + 1
    )

    def is_page_wrapper(block: Element) -> bool:
        # For example a page-wide form, a layout named after its sidebar, or an unclosed menu.
        if main and block.first <= main.first and main.end <= block.end:
            return True
        is_main = block.tag == "article" or 2 * unlinked_length(
            block
        ) > unlinked_length(blocks[0])
        return (
            is_main
            and title_count(block) > 0
            and not block.furniture & {"header", "banner"}
        )

    boilerplate = [
        block for block in blocks if block.furniture and not is_page_wrapper(block)
    ]
    # Headings inside an article's header are part of the main text.
    strict_boilerplate = [
        block
        for block in boilerplate
        if not (block.is_header and in_article[block.first])
    ]
    is_heading = np.array([line.block.tag in HEADINGS for line in lines], bool)
    is_boilerplate = np.where(
        is_heading,
        _coverage_mask(strict_boilerplate, len(lines)),
        _coverage_mask(boilerplate, len(lines)),
    )
    has_text = np.array([bool(line.text) for line in lines], bool)
    is_paragraph = is_heading | np.array(
        [line.block.tag == "p" for line in lines], bool
    )
    return (
        has_text
        & ~is_boilerplate
        & (is_paragraph | ~_link_list_mask(lines, unlinked_length))
    )


def _link_list_mask(
    lines: list[Line], unlinked_length: Callable[[Element], int]
) -> np.ndarray:
    """Flag link-heavy lines, except single-line items of a list or row with enough unlinked text."""
    text_length = _make_range_sum([len(line.text) for line in lines])

    def is_prose_item(block: Element) -> bool:
        is_item = block.tag in ITEM_TAGS and block.end - block.first == 1
        return is_item and 4 * unlinked_length(block.parent) >= text_length(
            block.parent
        )

    return np.array(
        [
            2 * line.unlinked < len(line.text) and not is_prose_item(line.block)
            for line in lines
        ],
        bool,
    )


def _find_content_container(
    lines: list[Line], blocks: list[Element], high_ratio_chars: np.ndarray
) -> Element | None:
    """Find the container of the high-ratio text: a semantic one if any, otherwise the smallest."""
    content_length = _make_range_sum(high_ratio_chars)
    total = high_ratio_chars.sum()
    title_count = _make_range_sum([line.block.tag == "h1" for line in lines])
    text_line_count = _make_range_sum([bool(line.text) for line in lines])
    title_parents = {block.parent for block in blocks if block.tag == "h1"}

    def is_semantic_container(block: Element) -> bool:
        if block.tag == "article" and title_count(block):
            return True
        return (block.tag in _LANDMARKS or block in title_parents) and content_length(
            block
        ) >= total * _MUCH

    def rank_key(block: Element) -> tuple:
        return (
            block.tag == "article",
            block.tag != "main",
            title_count(block) > 0,
            content_length(block),
        )

    def has_enough_content(block: Element) -> bool:
        is_container = block.tag not in TEXT_BLOCKS and text_line_count(block) > 1
        return is_container and content_length(block) >= total * (
            _MUCH if title_count(block) else _MOST
        )

    if candidates := list(filter(is_semantic_container, blocks[1:])):
        return max(candidates, key=rank_key)
    return min(
        filter(has_enough_content, blocks[1:]),
        key=lambda b: b.end - b.first,
        default=None,
    )


def _content_region(
    lines: list[Line], blocks: list[Element], high_ratio_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in the content container and in similar sibling sections."""
    container = _find_content_container(lines, blocks, high_ratio_chars)
    content_length = _make_range_sum(high_ratio_chars)
    if container is None:
        return _with_neighbouring_blocks(lines, high_ratio_chars > 0)
    signature = (container.parent, container.tag, container.classes)
    sections = [container]
    if container.classes or container.tag in ("article", "section"):
        sections += [
            b
            for b in blocks
            if (b.parent, b.tag, b.classes) == signature and content_length(b)
        ]
    region = _coverage_mask(sections, len(lines))
    has_title = any(
        line.block.tag == "h1" for line in lines[container.first : container.end]
    )
    return region if has_title else _with_leading_headings(lines, region)


def _with_leading_headings(lines: list[Line], region: np.ndarray) -> np.ndarray:
    """Extend the region to preceding headings, since a title often sits just before the container."""
    index = np.argmax(region) - 1
    while index >= 0 and (lines[index].block.tag in HEADINGS or not lines[index].text):
        region[index] = True
        index -= 1
    return region


def _with_neighbouring_blocks(lines: list[Line], is_high: np.ndarray) -> np.ndarray:
    """Select high-ratio lines and adjacent paragraphs and lists, for pages without a container."""
    is_eligible = is_high | np.array(
        [line.block.tag in TEXT_BLOCKS or not line.text for line in lines]
    )
    run_ids = np.cumsum(~is_eligible)
    return is_eligible & np.isin(run_ids, run_ids[is_high])
