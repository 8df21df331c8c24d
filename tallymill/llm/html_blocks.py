"""Parse a web page into text blocks and the tree of block-level elements that contain them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from tallymill.llm.markup import tokenize_html

# Inline elements, which do not start a new text block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
# Void elements, plus the document-level wrappers, which pages may omit or repeat.
IGNORED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class FirstBlock(NamedTuple):
    """The first text block inside an element, with the tag of the block's immediate container."""

    tag: str
    text: str
    is_link: bool


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Counts include the element itself and all its descendants."""

    parent: Element | None = None
    tag: str = ""
    attributes: dict[str, str] = field(default_factory=dict)
    opening: FirstBlock | None = None
    first_child_tag: str = ""
    last_child_tag: str = ""
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    titles: int = 0
    articles: int = 0


class Block(NamedTuple):
    """The text between two block-level tags, with its immediate containing element."""

    text: str
    link_chars: int
    element: Element


class _OpenTag(NamedTuple):
    """An open tag and the state applied to text directly inside it. `depth` is its block element's stack index."""

    tag: str
    element: Element
    depth: int = 0
    unread: bool = False
    linked: bool = False


class _BlockParser:
    """Tracks open elements to split text into blocks. Runs in linear time and tolerates missing or stray end tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element()]
        self._open = [_OpenTag("", self.elements[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._line_break()
        elif tag == "hr":
            self.end_block()
        if tag in IGNORED_TAGS:
            return

        in_skipped_inline = (
            self._open[-1].unread and not self._open[self._open[-1].depth].unread
        )
        is_block = not (
            tag in INLINE_TAGS or tag in NON_CONTENT_TAGS or in_skipped_inline
        )
        if is_block:
            self.end_block()
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close_from(self._open[-1].depth)

        _, element, depth, is_skipped, in_link = self._open[-1]
        if is_block:
            element = Element(element, tag, attributes)
            depth = len(self._open)
            self.elements.append(element)
        is_skipped = is_skipped or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        in_link = in_link or tag == "a" and _is_outgoing_link(attributes, element)
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, element, depth, is_skipped, in_link))

    def _line_break(self) -> None:
        """Treat a single `br` as whitespace and two consecutive ones as a block boundary."""
        while self._parts and self._parts[-1].isspace():
            self._parts.pop()
        if self._parts[-1:] == [""]:
            self.end_block()
        self._parts += [" ", ""]

    def end(self, tag: str) -> None:
        if self._depths.get(tag):
            self._close_from(self._depths[tag][-1])
        elif tag == "p":
            self.end_block()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].depth == len(self._open) - 1:
                self.end_block()
            self._depths[self._open.pop().tag].pop()

    def add_text(self, data: str) -> None:
        enclosing_tag = self._open[-1]
        if not enclosing_tag.unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if enclosing_tag.linked else 0

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._open[-1].element)
            )
        self._parts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _is_outgoing_link(attributes: dict[str, str], container: Element) -> bool:
    """Return whether an anchor counts as a link. Subheading permalinks (`#fragment`) do not."""
    href = attributes.get("href")
    return href is not None and not (
        container.tag in SUBHEADING_TAGS and href.startswith("#") and href != "#"
    )


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks, with entities decoded and whitespace collapsed, and its non-empty elements.

    Both lists are in document order, so the root is the first element and parents precede their children.
    """
    parser = _BlockParser()
    for token in tokenize_html(html):
        if isinstance(token, str):
            parser.add_text(token)
        elif token.is_end:
            parser.end(token.name)
        else:
            parser.start(token.name, token.attributes)
    parser.end_block()

    for text, link_chars, element in parser.blocks:
        element.blocks += 1
        element.chars += len(text)
        element.link_chars += link_chars
        first_block = FirstBlock(element.tag, text, 2 * link_chars > len(text))
        while element and not element.opening:
            element.opening = first_block
            element = element.parent
    for element in reversed(parser.elements):
        if element.chars and (parent := element.parent):
            element.titles += element.tag == "h1"
            element.articles += element.tag == "article"
            parent.first_child_tag = element.tag
            parent.last_child_tag = parent.last_child_tag or element.tag
            parent.blocks += element.blocks
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.titles += element.titles
            parent.articles += element.articles
    return parser.blocks, [element for element in parser.elements if element.chars]
