"""Split a page into lines using the standard library's streaming HTML parser.

No DOM tree is built. A line is the text between two block boundaries, and each block element
records the range of lines that it spans.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = frozenset("dd dt li td th".split())
# TEXT_BLOCKS form part of a text. _BLOCKS adds the containers that may hold an entire text.
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure legend li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
_BLOCKS = TEXT_BLOCKS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "section td".split()
)
_BREAKS = frozenset({"br", "hr"})
_VOID = _BREAKS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose text is code, metadata, fallback content or a control label.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Boilerplate is identified by tag name, or by a keyword in a role, class or id.
_HEADER_WORDS = frozenset({"header", "masthead"})
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = _HEADER_WORDS | frozenset(
    "ad ads adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog footer menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "share sidebar social sponsor sponsored subscribe".split()
)
# These indicate boilerplate only as ARIA roles. In a class name they may describe real content.
_BOILERPLATE_ROLES = frozenset("alert alertdialog form menubar search toolbar".split())
# Names such as "has-sidebar" or "tag-social" describe a layout or a topic, not the element.
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python cannot parse integers with thousands of digits. Eight digits already exceed any code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    furniture: frozenset[str]
    parent: Element | None
    first: int
    end: int = 0
    is_unread: bool = False
    id: str = ""

    @property
    def is_header(self) -> bool:
        """Whether the element has header markers and no other boilerplate markers."""
        return bool(self.furniture) and self.furniture <= _HEADER_WORDS


@dataclass
class Line:
    """A line of text with its non-link character count, tag count and enclosing block."""

    text: str
    unlinked: int
    tags: int
    block: Element


def _split_identifier(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    markers = _BOILERPLATE_TAGS & {tag}
    if not attributes:
        return markers
    markers |= _BOILERPLATE_ROLES & {attributes.get("role")}
    markers |= _BOILERPLATE_WORDS & {(attributes.get("aria-label") or "").lower()}
    # Skip heading ids, which are usually generated from the heading text.
    for attribute in (
        "role",
        "class",
        "itemprop",
        *(() if tag in HEADINGS else ("id",)),
    ):
        for name in (attributes.get(attribute) or "").split():
            words = _split_identifier(name)
            if _QUALIFIERS.isdisjoint(words):
                markers |= _BOILERPLATE_WORDS.intersection(words)
    return markers


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("body", "", frozenset(), None, 0)]
        self._block = self.blocks[0]
        self._open: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._unread_depth = 0
        self._article_has_prose = False
        self._pieces: list[str] = []
        self._linked = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS and not self._is_in_unread_tag():
            # As in a browser, this also closes any inline elements left open in the paragraph.
            self._close("p")
            if tag == self._block.tag and tag in ITEM_TAGS and not self._unread_depth:
                self._close(tag)
        elif tag == "a":
            self._close("a")
        is_block = tag in _BLOCKS and not self._unread_depth
        if is_block or tag in _BREAKS and not self._unread_depth:
            self._end_line()
        self._tags += 1
        if tag not in _VOID and tag not in ("html", "head", "body"):
            self._open_element(tag, dict(attrs), is_block)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br") and not self._unread_depth:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._unread_depth:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # The base class rejects an unknown "<![...>". Browsers parse it as a comment.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in [self.blocks[0], *self._open]:
            element.end = len(self.lines)

    def _is_in_unread_tag(self) -> bool:
        return bool(self._unread_depth) and any(
            self._open_tags[tag] for tag in _SKIPPED_TAGS
        )

    def _open_element(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> None:
        # In a code block, a class such as "comment" is only for syntax highlighting.
        is_code = not is_block and self._open_tags["pre"]
        markers = frozenset() if is_code else _boilerplate_markers(tag, attributes)
        if _is_hidden(attributes):
            markers |= {"hidden"}
        if tag == "article" and not self._open_tags[tag]:
            self._article_has_prose = False
        elif tag == "article" and self._article_has_prose:
            # The HTML standard represents user comments as nested <article> elements.
            markers |= {"comment"}
        element = Element(
            tag, attributes.get("class") or "", markers, self._block, len(self.lines)
        )
        if is_block:
            element.id = attributes.get("id") or ""
            self.blocks.append(element)
            self._block = element
        elif tag in _SKIPPED_TAGS or markers:
            element.is_unread = True
            self._unread_depth += 1
        elif tag != "a" and not self._open_tags[tag]:
            # Inline formatting tags are often misnested, so their end tags must not close a block.
            return
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._unread_depth -= element.is_unread
            if element is self._block:
                self._end_line()
                element.end, self._block = len(self.lines), element.parent

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text or self._tags:
            self.lines.append(
                Line(text, max(0, len(text) - self._linked), self._tags, self._block)
            )
        if text and self._block.tag == "p" and not self._open_tags["header"]:
            self._article_has_prose = True
        self._pieces, self._linked, self._tags = [], 0, 0


def _unmark_topic_sections(lines: list[Line], blocks: list[Element]) -> None:
    """Remove false boilerplate markers from sections whose ids are generated from their headings.

    If similar sibling sections follow that convention, an id such as "related-work" is only a
    topic. An id that ends in a boilerplate keyword, such as "reader-comments", keeps its markers.
    """
    headings = (
        b for b in blocks if b.tag in HEADINGS and b.parent.id and b.first < b.end
    )
    candidates = (
        (heading.parent, _split_identifier(lines[heading.first].text))
        for heading in headings
    )
    sections = [
        (block, words)
        for block, words in candidates
        if words == _split_identifier(block.id)
    ]
    content_signatures = {
        (b.parent, b.tag, b.classes)
        for b, words in sections
        if words and not b.furniture
    }
    for block, words in sections:
        is_topic = _BOILERPLATE_WORDS.isdisjoint(words[-1:])
        if is_topic and (block.parent, block.tag, block.classes) in content_signatures:
            block.furniture = block.furniture.difference(words)


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and block elements in document order. The first element is the root."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    _unmark_topic_sections(parser.lines, parser.blocks)
    return parser.lines, parser.blocks
