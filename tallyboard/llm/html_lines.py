"""Extract the text lines of an HTML page, excluding boilerplate identified from its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_INLINE_TAGS = _parse_name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby"
    " s samp small span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _parse_name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video"
)
_IMPLICITLY_CLOSED_TAGS = _parse_name_set("dd dt li p td th tr")
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_TEXT_FLOW_TAGS = (
    _INLINE_TAGS | _HEADING_TAGS | _parse_name_set("blockquote li ol p pre section ul")
)
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
# Keywords in a class or id that indicate non-article content.
_BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sharing sidebar social sponsor sponsored"
    " subscribe widget"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar and tag-cookies do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# As in a browser, unclosed markup extends to the end of the page. This keeps the scan linear,
# whereas html.parser can take minutes on a long page of malformed tags.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile(r"(&#)0*([0-9]{1,8})[0-9]*")


class PageText(NamedTuple):
    """A page's text lines, and whether they come from content marked up as main or article."""

    lines: list[str]
    is_marked: bool


def extract_page_text(html: str) -> PageText:
    """Extract the page's text blocks in order, decoding entities and collapsing whitespace.

    Excludes scripts, styles, hidden elements, blocks that are mostly links, and elements whose tag,
    role, class or id indicates boilerplate such as menus, adverts or comments. If a main or article
    element contains the headline or at least a quarter of the text, everything else is excluded.
    If the page has exactly one headline, text outside the common ancestor of that headline and the
    container with the most text is also excluded.
    """
    blocks = [
        block for block in _BlockParser().read(html) if not block.element.is_furniture
    ]
    is_marked = False
    for marker in ("main", "article"):
        marked_blocks = [block for block in blocks if marker in block.element.marks]
        if marked_blocks and (
            _find_headlines(marked_blocks) or 4 * _size(marked_blocks) >= _size(blocks)
        ):
            content_markers = (
                {marker, "headline"}
                if is_marked and not _find_headlines(marked_blocks)
                else {marker}
            )
            blocks, is_marked = [
                block for block in blocks if content_markers & block.element.marks
            ], True
    lines = [
        block.text
        for block in _select_blocks_around_headline(blocks)
        if not block.is_link or (is_marked and "prose" in block.element.marks)
    ]
    return PageText(lines, is_marked)


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element whose descendants inherit its markers and boilerplate flag.

    Elements are numbered in document order, and ``last`` is the number of the last descendant.
    Text is attributed to its ``holder``: the container of its paragraph, list or section.
    """

    tag: str
    marks: frozenset[str]
    is_furniture: bool
    parent: _Element | None
    number: int
    holder: int
    last: float = float("inf")

    def contains(self, number: int) -> bool:
        return self.number <= number <= self.last


class _Block(NamedTuple):
    text: str
    element: _Element
    is_link: bool


def _find_headlines(blocks: list[_Block]) -> list[_Element]:
    return [block.element for block in blocks if "headline" in block.element.marks]


def _select_blocks_around_headline(blocks: list[_Block]) -> list[_Block]:
    text_lengths = Counter()
    for block in blocks:
        if not block.is_link and "headline" not in block.element.marks:
            text_lengths[block.element.holder] += len(block.text)
    if len(headlines := _find_headlines(blocks)) != 1 or not text_lengths:
        return blocks
    ancestor, largest_container = headlines[0], max(text_lengths, key=text_lengths.get)
    while ancestor.parent and (
        "article" in ancestor.parent.marks or not ancestor.contains(largest_container)
    ):
        ancestor = ancestor.parent
    return [block for block in blocks if ancestor.contains(block.element.number)]


class _BlockParser:
    def __init__(self) -> None:
        self._blocks: list[_Block] = []
        self._open = [_Element("", frozenset(), False, None, 0, 0)]
        self._opened = 0
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_size = 0

    def read(self, html: str) -> list[_Block]:
        offset = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["end"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[offset:])
        self._end_block()
        return self._blocks

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if self._breaks_line(tag):
            self._end_block()
            if tag != "br" and self._open_tags["p"]:
                self._close("p")
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._enter(tag, *_classify_element(tag, attributes))

    def _close(self, tag: str) -> None:
        if self._breaks_line(tag):
            self._end_block()
        if self._open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                element = self._open.pop()
                element.last, closed_tag = self._opened, element.tag
                self._open_tags[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        if text and "hidden" not in (markers := self._open[-1].marks):
            text = (
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"\1\2", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._link_size += len(text.strip()) if "link" in markers else 0

    def _breaks_line(self, tag: str) -> bool:
        return (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and "hidden" not in self._open[-1].marks
        )

    def _enter(
        self, tag: str, own_markers: frozenset[str], is_boilerplate: bool
    ) -> None:
        parent = self._open[-1]
        markers = parent.marks | own_markers
        self._opened += 1
        container = parent.holder if tag in _TEXT_FLOW_TAGS else self._opened
        is_boilerplate |= parent.is_furniture
        self._open.append(
            _Element(tag, markers, is_boilerplate, parent, self._opened, container)
        )
        self._open_tags[tag] += 1
        # Ancestors of the main content are not boilerplate, even a form or an unclosed menu.
        if "main" in own_markers or (tag == "h1" and "article" in markers):
            for element in reversed(self._open):
                if not element.is_furniture:
                    break
                element.is_furniture = False

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._blocks.append(
                _Block(text, self._open[-1], 2 * self._link_size > len(text))
            )
        self._parts, self._link_size = [], 0


@lru_cache(maxsize=256)
def _classify_element(tag: str, written: str) -> tuple[frozenset[str], bool]:
    """Return an element's own markers and boilerplate flag, given its tag and raw attributes."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(written)
    }
    is_boilerplate = tag in _BOILERPLATE_TAGS or _has_boilerplate_attributes(
        tag, attributes
    )
    if is_boilerplate and tag in _INLINE_TAGS:
        return frozenset({"hidden"}), False
    return frozenset(_detect_markers(tag, attributes)), is_boilerplate


def _detect_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    has_hidden_style = "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
        attributes["style"]
    )
    conditions = {
        "hidden": tag in _NON_TEXT_TAGS or "hidden" in attributes or has_hidden_style,
        "link": tag == "a" and "href" in attributes,
        "prose": tag == "p" or tag in _HEADING_TAGS,
        "headline": tag == "h1",
        "article": tag == "article" or attributes.get("itemprop") == "articleBody",
        "main": tag == "main" or attributes.get("role") == "main",
    }
    return {marker for marker, applies in conditions.items() if applies}


def _has_boilerplate_attributes(tag: str, attributes: dict[str, str]) -> bool:
    # A heading's id repeats its text, and classes on the body describe the whole page.
    if not attributes or tag in ("html", "body") or tag in _HEADING_TAGS:
        return False
    identifiers = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = map(str.lower, _IDENTIFIER_WORD_PATTERN.findall(identifiers))
    return attributes.get(
        "role"
    ) in _BOILERPLATE_ROLES or not _BOILERPLATE_KEYWORDS.isdisjoint(words)


def _size(blocks: list[_Block]) -> int:
    return sum(len(block.text) for block in blocks if not block.is_link)
