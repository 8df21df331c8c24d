"""Tokenize HTML into tags and text. Unlike `html.parser`, this runs in linear time and never fails on invalid HTML."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# End-tag patterns for raw text elements, whose content is neither markup nor body text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
# Numeric character references far outside the Unicode range, which may exceed the digit limit of `int`.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{20,};?")


class Tag(NamedTuple):
    name: str
    is_end: bool
    attributes: dict[str, str]


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def tokenize_html(page: str) -> Iterator[Tag | str]:
    """Yield a page's tags and decoded text, skipping comments, declarations and raw text such as scripts and styles."""
    pos = int(page.startswith("\ufeff"))
    while match := _MARKUP_PATTERN.search(page, pos):
        if match.start() > pos:
            yield _decode_entities(page[pos : match.start()])
        pos = match.end()
        if not match["name"]:
            continue
        name, raw_attributes = match["name"].lower(), match["rest"]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        yield Tag(name, bool(match["end"]), attributes)
        if raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/")):
            yield Tag(name, True, {})
        elif name in _RAW_TEXT_END_PATTERNS and not match["end"]:
            pos = _RAW_TEXT_END_PATTERNS[name].search(page, pos).start()
    if pos < len(page):
        yield _decode_entities(page[pos:])
