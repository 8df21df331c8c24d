"""Synthetic HTML pages with non-semantic class names, covering every combination of body, frame and listing template."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from itertools import product

from tests.llm.corpus import generate_text


def _render_each(template: str, texts: Sequence[str]) -> str:
    return "".join(template.format(text, no=i) for i, text in enumerate(texts))


# Each value is (article template with `title`, `lead` and `rest` placeholders, template for each paragraph in `rest`).
BODY_TEMPLATES = {
    "paragraphs": ("<h1>{title}</h1><p>{lead}</p>{rest}", "<p>{}</p>"),
    "line breaks": ("<h1>{title}</h1>{lead}{rest}", "<br><br>{}"),
    "divs as paragraphs": ("<h1>{title}</h1><div>{lead}</div>{rest}", "<div>{}</div>"),
    "wrapped paragraphs": (
        "<h1>{title}</h1><div class=k1><p>{lead}</div>{rest}",
        "<div class=k1><p>{}</div>",
    ),
    "numbered wrappers": (
        "<h1>{title}</h1><div id=a1><p>{lead}</div>{rest}",
        "<div id=b{no}><p>{}</div>",
    ),
    "sections": (
        "<h1>{title}</h1><section><p>{lead}</section>{rest}",
        "<section><p>{}</section>",
    ),
    "a header": (
        "<article><header><h1>{title}</h1></header><div><p>{lead}</p>{rest}</div></article>",
        "<p>{}</p>",
    ),
    "a lesser title": (
        "<h2>{title}</h2><div class=k1><p>{lead}</p>{rest}</div>",
        "<p>{}</p>",
    ),
    "a lead": (
        "<h1>{title}</h1><div class=k1>{lead}</div><div class=k2>{rest}</div>",
        "<p>{}</p>",
    ),
}
FRAME_TEMPLATES = [
    "<article>{}</article>{}",
    "<article>{}{}</article>",
    "<div class=f1>{}</div>{}",
    "<div class=f1>{}{}</div>",
    "<main>{}{}</main>",
    "<table><tr><td><a href=/>Home</a><td>{}</table>{}",
]
# Each item is (listing container template, entry template).
LISTING_TEMPLATES = [
    (
        "<div class=l1><h3>Voices</h3>{}</div>",
        "<div class=l2><span>Reader {no}</span><p>{}</p></div>",
    ),
    (
        "<div class=l1><h3>Voices</h3><ol>{}</ol></div>",
        "<li><div><a href=/u>Reader {no}</a></div><p>{}</p></li>",
    ),
    ("<div class=l1><h3>Comments (12)</h3>{}</div>", "<p>{}</p>"),
    ("<div class=l1>{}</div>", "<h3><a href=/{no}>Another story</a></h3><p>{}</p>"),
]


def _build_page(
    body: tuple[str, str], frame: str, listing: tuple[str, str], seed: int
) -> tuple[str, list[str]]:
    rng = random.Random(repr((body, frame, listing, seed)))

    def generate_texts(count: int, min_words: int, max_words: int) -> list[str]:
        return [
            generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))
            for _ in range(count)
        ]

    title, lead, *rest = blocks = generate_texts(1, 3, 9) + generate_texts(
        rng.randint(3, 9), 20, 90
    )
    article = body[0].format(title=title, lead=lead, rest=_render_each(body[1], rest))
    entries = listing[0].format(
        _render_each(listing[1], generate_texts(rng.randint(2, 20), 10, 35))
    )
    menu = (
        f"<ul>{_render_each('<li><a href=/{no}>{}</a>', generate_texts(8, 1, 6))}</ul>"
    )
    notice, about, footer = generate_texts(3, 10, 40)
    content = f"{frame.format(article, entries)}<div class=s1><h3>About</h3><p>{about}</p>{menu}</div>"
    return (
        _render_each(
            "<div class=p{no}>{}</div>",
            [menu, f"<p>{notice}</p>", content, f"<p>{footer}</p>"],
        ),
        blocks,
    )


def generate_pages(body_name: str) -> Iterator[tuple[str, list[str]]]:
    """Generate `(html, article text blocks)` pairs for the named body template."""
    return (
        _build_page(BODY_TEMPLATES[body_name], *variant)
        for variant in product(FRAME_TEMPLATES, LISTING_TEMPLATES, range(3))
    )
