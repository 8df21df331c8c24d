"""Extract a web page's article using tag-path ratios (based on Wu et al., "Web news extraction via path ratios", 2013).

Blocks with the same tag path have the same role in a page, and the article's path has the most text and
punctuation. Scoring paths rather than individual blocks keeps a one-word paragraph together with its neighbours.

1. *Aggregate* each path's non-link text and punctuation per *passage*: blocks that share a container or are
   adjacent. An article's paragraphs form a single passage, whereas each teaser or comment is a separate one.
2. *Smooth* both ratios over the path tree, so headings, lists and quotes inherit the ratios of nearby prose.
3. *Combine* the ratios into one score, scaled by the path's markup-based weight.
4. *Threshold* relative to the page's best unsmoothed path score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import Columns, map_rows
from tallymill.llm.columns import text_bytes
from tallymill.llm.html_blocks import Block, Element, parse_blocks
from tallymill.llm.tag_paths import (
    MAX_LINK_DENSITY,
    MIN_PROSE_CHARS,
    TagPath,
    build_tag_paths,
)

# Sentence and clause punctuation in Latin, Arabic, Indic and East Asian scripts.
PUNCTUATION = ".,;:!?،؟।。、，；：！？"
# Elements that structure body text. Others, such as `div`, may instead start a different layout section.
TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre summary table "
    "tbody td tfoot th thead tr ul".split()
)
_LAYOUT_DAMPING = 0.2
_PUNCTUATION_WEIGHT = 0.3
_THRESHOLD = 0.4
# Maximum distance in blocks from a title to the article body, allowing for a byline, date or lead in between.
_MAX_TITLE_DISTANCE = 3


def _smooth_ratios(
    paths: Sequence[TagPath], ratios: Mapping[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate the maximum ratio up and down the path tree, damping it at each layout element."""

    def get_damping_factor(path: TagPath) -> float:
        is_article_section = path.parent.in_article and path.has_children
        return (
            1.0
            if path.tag in TEXT_STRUCTURE_TAGS or is_article_section
            else _LAYOUT_DAMPING
        )

    smoothed = {path: ratios.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        # Do not propagate up from cells or listings: prose may contain a table, but a cell that wraps prose is layout,
        # and comments must not boost nearby paths.
        is_boundary = path.tag == "td" or path.in_listing and not path.parent.in_listing
        propagated = (
            0.0
            if is_boundary
            else max(get_damping_factor(path) * smoothed[path], ratios.get(path, 0.0))
        )
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    for path in paths[1:]:
        smoothed[path] = max(
            smoothed[path], get_damping_factor(path) * smoothed[path.parent]
        )
    return smoothed


def _combine_path_features(path: TagPath, length: float, punctuation: float) -> float:
    return (
        path.weight
        * length ** (1 - _PUNCTUATION_WEIGHT)
        * punctuation**_PUNCTUATION_WEIGHT
    )


def score_paths(
    blocks: Sequence[Block], paths: Mapping[Element, TagPath]
) -> dict[TagPath, float]:
    """Score every candidate content path, i.e. those with a non-zero markup weight and a low link density.

    Scores are normalized so that the best unsmoothed score is 1.
    """
    chars = Counter()
    link_chars = Counter()
    punctuation_counts = Counter()
    passage_counts = Counter()
    containers, previous_path = {}, None
    for text, block_link_chars, element in blocks:
        if (path := paths[element]).weight:
            chars[path] += len(text)
            link_chars[path] += (
                0 if path.tag == "h1" and path.owns_headers else block_link_chars
            )
            punctuation_counts[path] += sum(map(text.count, PUNCTUATION))
            passage_counts[path] += (
                path is not previous_path
                and containers.get(path, element) is not element.parent
            )
            containers[path], previous_path = element.parent, path

    unique_paths = list(dict.fromkeys(paths.values()))
    candidates = [
        path for path in chars if link_chars[path] <= MAX_LINK_DENSITY * chars[path]
    ]
    length = {
        path: (chars[path] - link_chars[path]) / passage_counts[path]
        for path in candidates
    }
    punctuation = {
        path: 1 + punctuation_counts[path] / passage_counts[path] for path in candidates
    }
    max_score = max(
        (
            _combine_path_features(path, length[path], punctuation[path])
            for path in candidates
        ),
        default=1.0,
    )
    length, punctuation = _smooth_ratios(unique_paths, length), _smooth_ratios(
        unique_paths, punctuation
    )
    return {
        path: _combine_path_features(path, length[path], punctuation[path]) / max_score
        for path in candidates
    }


def _find_title_and_lead(blocks: Sequence[Block], selected: Sequence[int]) -> list[int]:
    """Return the block indices of the title just before the selected text and of any lead paragraphs in between."""
    body_start = next(
        (i for i in selected if blocks[i].element.tag != "h1"), selected[0]
    )
    preceding = range(max(body_start - _MAX_TITLE_DISTANCE, 0), body_start)
    headings = [i for i in preceding if blocks[i].element.tag in ("h1", "h2")]
    if not headings or blocks[body_start].element.tag in ("h1", "h2"):
        return []
    # An `h2` counts as the title only if it is a sibling of the body text's container.
    title = blocks[headings[-1]].element
    container = blocks[body_start].element.parent
    if title.tag == "h2" and not (container and title.parent is container.parent):
        return []
    lead = (
        i
        for i in range(headings[-1] + 1, body_start)
        if len(blocks[i].text) > MIN_PROSE_CHARS
    )
    return [headings[-1], *lead]


def main_text(html: str, threshold: float = _THRESHOLD) -> str:
    """Return the text of blocks whose path scores at least `threshold` times the best, plus the title and lead."""
    blocks, elements = parse_blocks(html)
    paths = build_tag_paths(elements) if blocks else {}
    if not (scores := score_paths(blocks, paths)):
        return ""
    eligible = [block for block in blocks if paths[block.element] in scores]
    selected = [
        i
        for i, block in enumerate(eligible)
        if scores[paths[block.element]] >= threshold
    ]
    return "\n\n".join(
        eligible[i].text
        for i in sorted({*selected, *_find_title_and_lead(eligible, selected)})
    )


def extract_main_text(
    pages: DataFrame,
    *,
    keep: Sequence[str] = ("page_id", "url"),
    threshold: float = _THRESHOLD,
) -> DataFrame:
    """Return the `keep` columns, the main `text` of each row's full `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace or a single `br` within a block collapses to one space, and blocks are
    joined in document order by two newlines. Pages are processed independently, so there is no shuffle or host skew.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is parsed best-effort.
    Tied paths are all selected. Null ids and duplicate rows get no special handling. Columns not in `keep` are
    dropped, and empty input returns no rows.
    """
    if not 0 <= threshold <= 1:
        raise ValueError("threshold must be between 0 and 1")

    def extract_batch(html_batch: pa.Array) -> Columns:
        texts = [
            main_text(raw_html.decode(errors="replace"), threshold)
            for raw_html in html_batch.to_pylist()
        ]
        return texts, [len(text) for text in texts]

    return map_rows(
        pages, keep, extract_batch, "text string, n_chars bigint", text_bytes("html")
    )
