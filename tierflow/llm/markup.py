"""Parse an HTML page into lines of text, each with its tag count."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories: void (no content), block-level (start a new line) and ignored (no prose).
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
# Blocks that form part of an article, as opposed to containers that could hold all of it.
TEXT_BLOCK_TAGS = PARAGRAPH_TAGS | set("blockquote dl figure hgroup ol ul".split())
BLOCKS = TEXT_BLOCK_TAGS | set(
    "article aside body br center details dialog div fieldset footer form header hr html main menu "
    "nav section table tbody td tfoot th thead tr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps each start tag to the elements with optional end tags that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog foot footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply search share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numbers this long can exceed Python's integer parsing limit and are not valid code points.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines `first` (inclusive) to `end` (exclusive).

    A container is a block not in `TEXT_BLOCK_TAGS`, and `box` is its parent container. Containers
    share a `path` if their tags and classes match all the way to the root. `is_plain` marks a
    container with neither a class nor a semantic tag.
    """

    tag: str
    first: int
    end: int = 0
    is_furniture: bool = False
    is_unseen: bool = False
    is_header: bool = False
    is_plain: bool = True
    path: int = 0
    box: Element | None = field(default=None, repr=False)


@dataclass
class Line:
    """The text of one block, with its link density and the tag count since the previous line."""

    text: str
    tags: int
    link_share: float
    block: str
    box: Element


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return the visible lines and the block elements containing them, children before parents."""
    parser = _PageParser()
    parser.feed(OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    return parser.lines, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._box = Element("body", 0)
        self._open: list[Element] = []
        self._open_blocks: list[Element] = []
        self._depths: Counter[str] = Counter()
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._tags = self._link_chars = self._unseen = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            tags_to_close = () if tag == "br" else {"p", *IMPLIED_END_TAGS.get(tag, ())}
            while self._open_blocks and self._open_blocks[-1].tag in tags_to_close:
                self._close(self._open_blocks[-1].tag)
            self._end_line()
        self._tags += 1
        if tag not in VOID_TAGS:
            element = _describe(tag, dict(attrs), len(self.lines))
            self._open.append(element)
            if tag in BLOCKS:
                self._open_blocks.append(element)
                if tag not in TEXT_BLOCK_TAGS:
                    self._enter(element, dict(attrs).get("class"))
            self._depths[tag] += 1
            self._unseen += element.is_unseen

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close(tag)
        elif tag in BLOCKS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` sections as comments, as browsers do; the base class raises on most."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close(self._open[-1].tag)
        self._end_line()
        self._box.end = len(self.lines)

    def _enter(self, container: Element, classes: str | None) -> None:
        container.path = self._paths.setdefault(
            (self._box.path, container.tag, classes), len(self._paths) + 1
        )
        container.is_plain = not classes and container.tag not in (
            "article",
            "main",
            "section",
        )
        container.box, self._box = self._box, container

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any open descendants."""
        closed_tag = None
        while closed_tag != tag:
            element = self._open.pop()
            closed_tag = element.tag
            if closed_tag in BLOCKS:
                self._end_line()
                self._open_blocks.pop()
                element.end = len(self.lines)
                if element.end > element.first:
                    self.blocks.append(element)
                if element is self._box:
                    self._box = element.box
            self._depths[closed_tag] -= 1
            self._unseen -= element.is_unseen

    def _end_line(self) -> None:
        if self._pieces and not self._unseen:
            if text := " ".join("".join(self._pieces).split()):
                block = self._open_blocks[-1] if self._open_blocks else self._box
                link_density = min(self._link_chars / len(text), 1.0)
                self.lines.append(
                    Line(text, self._tags, link_density, block.tag, self._box)
                )
                self._tags = 0
            self._pieces, self._link_chars = [], 0


def _describe(tag: str, attributes: dict[str, str | None], first_line: int) -> Element:
    element = Element(
        tag,
        first_line,
        0,
        tag in BOILERPLATE_TAGS,
        tag in IGNORED_TAGS,
        tag == "header",
    )
    if attributes and tag not in ("html", "body", "main"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        matched_keywords = BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, NAME_TOKEN_PATTERN.findall(attribute_text))
        )
        element.is_furniture |= bool(matched_keywords)
        element.is_header |= matched_keywords == {"header"}
        element.is_unseen |= (
            "hidden" in attributes
            or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            or (
                bool(matched_keywords - {"comment"})
                and tag not in BLOCKS
                and tag != "a"
            )
        )
    return element
