"""Group a page's elements by root-to-leaf tag path, and weight each path as content or boilerplate from its markup."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from tallymill.llm.html_blocks import Element
from tallymill.llm.listings import find_listings

# Tags, ARIA roles and class name keywords that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus feedback foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond responses share sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Class name keywords that indicate an article, so that a header inside it is not mistaken for the site header.
ARTICLE_WORDS = frozenset("article entry post story".split())

MAX_LINK_DENSITY = 0.6
# Shorter text may be a byline, a date or a caption.
MIN_PROSE_CHARS = 80
_LANDMARK_WEIGHT = 8.0
_TITLE_CONTAINER_WEIGHT = 2.5
_LISTING_WEIGHT = 0.1

# Modifier classes such as `has-sidebar` or `tag-social` describe an element's state or topic, not its purpose.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_TEXT_TAG_PATTERN = re.compile("h[1-6]|p|li")
_CLASS_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True, eq=False, slots=True)
class TagPath:
    """The chain of block elements from the root to a text block.

    `weight` is the relative likelihood, based on the markup, that the path is content: 1 is neutral and 0 excludes it.
    """

    parent: TagPath | None = None
    tag: str = ""
    weight: float = 1.0
    has_children: bool = True
    in_article: bool = False
    owns_headers: bool = False
    in_listing: bool = False


def _get_classes_and_id(element: Element) -> tuple[str, ...]:
    """Return an element's classes and id. Ids on headings, paragraphs and list items are ignored as link targets."""
    attrs = ["class"] if _TEXT_TAG_PATTERN.fullmatch(element.tag) else ["class", "id"]
    return tuple(
        name for attr in attrs for name in element.attributes.get(attr, "").split()
    )


def _words(element: Element) -> frozenset[str]:
    words = (
        [word.lower() for word in _CLASS_WORD_PATTERN.findall(name)]
        for name in _get_classes_and_id(element)
    )
    return frozenset().union(*filter(_MODIFIER_WORDS.isdisjoint, words))


def _path_step_key(element: Element) -> tuple:
    """Return the grouping key for an element. Elements with the same key and parent path share a path.

    The key includes the tag, classes, id and role, although sections and numbered blocks may differ in their ids. Bare
    `div`s would be indistinguishable, so containers are also keyed by their first child's tag and by whether their
    link density is high.
    """
    names = _get_classes_and_id(element) if element.attributes else ()
    if (
        element.tag == "section"
        or element.blocks == 1
        and element.attributes.get("id", "")[-1:].isdigit()
    ):
        names = element.attributes.get("class"), _words(element).isdisjoint(
            BOILERPLATE_WORDS
        )
    is_link_heavy = element.link_chars > MAX_LINK_DENSITY * element.chars
    is_bare_wrapper = not names and element.blocks == 1
    structure = (
        (element.first_child_tag, is_link_heavy, is_bare_wrapper)
        if element.first_child_tag
        else None
    )
    return element.tag, names, element.attributes.get("role"), structure


def _find_title_containers(elements: Sequence[Element]) -> set[Element]:
    """For each title, find the smallest element that starts with it and contains more than a title and a byline."""
    containers = {}
    for element in elements:
        tag, title, _ = element.opening
        has_body = (
            element.first_child_tag == "h1"
            and element.blocks > 1
            and element.tag not in ("header", "hgroup")
        )
        if (
            tag == "h1"
            and element.titles == 1
            and (has_body or element.chars - len(title) > MIN_PROSE_CHARS)
        ):
            containers[title] = element
    return set(containers.values())


def _extend_path(
    parent: TagPath,
    element: Element,
    page: Element,
    is_title_container: bool,
    is_listing: bool,
) -> TagPath:
    tag = element.tag
    role = element.attributes.get("role")
    words = _words(element)
    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role)
    owns_headers = (
        parent.owns_headers
        or is_main
        or is_article
        or not words.isdisjoint(ARTICLE_WORDS)
    )

    # A form, or a class such as `sidebar-layout`, may wrap the whole page, in which case it is not boilerplate.
    has_all_landmarks = (
        element.titles == page.titles > 0
        or not page.titles
        and element.articles == page.articles == 1
    )
    encloses_page = has_all_landmarks and 2 * element.chars > page.chars
    is_site_header = not owns_headers and (tag == "header" or "header" in words)
    has_boilerplate_hint = (
        is_site_header or tag == "form" or not words.isdisjoint(BOILERPLATE_WORDS)
    )
    is_reply = is_article and parent.in_article and not element.titles
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_reply:
        weight = 0.0
    elif is_main:
        weight = _LANDMARK_WEIGHT
    elif has_boilerplate_hint and not encloses_page:
        weight = 0.0
    elif is_listing and not parent.in_listing:
        weight = parent.weight * _LISTING_WEIGHT
    elif (
        is_article and not parent.in_article and (element.titles or page.articles <= 1)
    ):
        weight = parent.weight * _LANDMARK_WEIGHT
    elif is_title_container:
        weight = parent.weight * _TITLE_CONTAINER_WEIGHT
    else:
        weight = parent.weight
    in_article = parent.in_article or is_article
    in_listing = parent.in_listing or is_listing
    return TagPath(
        parent,
        tag,
        weight,
        bool(element.first_child_tag),
        in_article,
        owns_headers,
        in_listing,
    )


def build_tag_paths(elements: Sequence[Element]) -> dict[Element, TagPath]:
    """Map each element of a page to its tag path, preserving element order."""
    page, *descendants = elements
    paths, path_cache = {page: TagPath()}, {}
    title_containers = _find_title_containers(descendants)
    listings = find_listings(elements)
    for element in descendants:
        parent = paths[element.parent]
        flags = element in title_containers, element in listings
        key = parent, _path_step_key(element), flags
        if key not in path_cache:
            path_cache[key] = _extend_path(parent, element, page, *flags)
        paths[element] = path_cache[key]
    return paths
