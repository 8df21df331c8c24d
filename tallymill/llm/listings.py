"""Detect comment threads and teaser lists from DOM structure, for pages without informative class names."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from tallymill.llm.html_blocks import SUBHEADING_TAGS, Element

# English headings that introduce non-article sections, with an optional count.
_LISTING_HEADING_PATTERN = re.compile(
    r"""[\d\W]*(?:(?:readers?'?\ |user\ )?comments?|replies|leave\ a\ (?:comment|reply)|advertisement|sponsored
        |(?:related|more|popular|recent)\ (?:articles|posts|stories)|most\ (?:read|popular))[\d\W]*""",
    re.IGNORECASE | re.VERBOSE,
)
_ENTRY_TAGS = frozenset(("article", "div", "li"))
_COMMENT_BODY_TAGS = frozenset(("blockquote", "div", "footer", "p"))
_MAX_BYLINE_CHARS = 48
_MAX_HEADING_CHARS = 100
_MAX_TEASER_CHARS = 300


def _looks_like_entry(element: Element) -> bool:
    """Return whether an element looks like a teaser (linked heading first) or a comment (short byline, then body)."""
    tag, text, is_link = element.opening
    if tag in SUBHEADING_TAGS:
        return is_link
    is_byline = len(text) <= _MAX_BYLINE_CHARS and not text.endswith((".", "!", "?"))
    is_list_item = element.tag == "li" and tag == "p"
    has_comment_body = (
        element.blocks > 1 and element.last_child_tag in _COMMENT_BODY_TAGS
    )
    return (
        element.tag in _ENTRY_TAGS
        and is_byline
        and has_comment_body
        and not is_list_item
    )


def _has_listing_heading(element: Element) -> bool:
    tag, text, _ = element.opening
    return (
        element.first_child_tag == tag
        and tag in SUBHEADING_TAGS
        and bool(_LISTING_HEADING_PATTERN.fullmatch(text))
    )


def find_listings(elements: Sequence[Element]) -> set[Element]:
    """Return entries with a similar sibling, and elements that have a listing heading or contain mostly entries.

    `elements` must be in document order. An element that contains a page title (`h1`) is never a listing.
    """
    candidates = [
        element for element in elements if element.parent and not element.titles
    ]
    entries = filter(_looks_like_entry, candidates)
    signatures = {
        entry: (entry.parent, entry.tag, entry.attributes.get("class"))
        for entry in entries
    }
    signature_counts = Counter(signatures.values())
    listings, listing_chars = set(), Counter()
    for element in reversed(candidates):
        is_entry = signature_counts[signatures.get(element)] > 1
        is_entry_container = (
            listing_chars[element]
            and element.chars - listing_chars[element] <= _MAX_HEADING_CHARS
        )
        if is_entry or is_entry_container or _has_listing_heading(element):
            listings.add(element)
            # A teaser with no container of its own spans its heading plus some of the following text.
            listing_chars[element] = (
                _MAX_TEASER_CHARS if element.tag in SUBHEADING_TAGS else element.chars
            )
        listing_chars[element.parent] += listing_chars[element]
    return listings
