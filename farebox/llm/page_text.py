"""Main text of web pages: a chain of text blocks, labelled by a conditional random field.

Whether a block belongs to the article shows in the elements around it and in
its text, and blocks mostly continue what the one before them was. The field
learns both from labelled pages: a few shipped with this package, and pages
of the table itself whose own markup tells the article from the rest. These
count twice, once without the telling elements, so that the other signs are
learnt too.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.chain_field import ChainField, fit_chain_field
from farebox.llm.html_blocks import Block, Element, carried, text_blocks
from farebox.llm.labelled_pages import LABELLED_PAGES

#: Pages of the table to learn from, about, and the most characters of one.
TRAINING_PAGES = 150
TRAINING_CHARS = 100_000
#: How often each shipped page counts.
SHIPPED_WEIGHT = 5

ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("nav header footer aside form button dialog menu".split())
#: Words in the class, id or role of elements that hold no main text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments cookie consent disqus footer "
    "header menu modal nav navbar navigation newsletter notice popup promo related reply replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_HINTS = re.compile(
    r"©|\b(?:copyright|cookies?|subscribe|newsletter|sign up|log in|advertisement|sponsored|privacy policy|"
    r"terms of use|all rights reserved|reply|comments?)\b",
    re.IGNORECASE,
)


def block_features(
    blocks: list[Block], hide: frozenset[str] = frozenset(), known: Container[str] | None = None
) -> list[set[str]]:
    """Names of what holds for each block; elements in ``hide`` are passed over.

    Of the elements around a block only ``known`` features are named, if given.
    """

    def enter(outside: tuple[frozenset[str], str], element: Element) -> tuple[frozenset[str], str]:
        if element.name in hide:
            return outside
        new = {f"in {element.name}", *(f"named {word}" for word in element.words)}
        if not ASIDE_NAMES.isdisjoint(element.words):
            new.add("named as aside")
        if known is not None:
            new = {feature for feature in new if feature in known}
        return (outside[0] if new <= outside[0] else outside[0] | new), element.name

    chain = []
    for place, (block, (around, innermost)) in enumerate(zip(blocks, carried(blocks, (frozenset(), "nothing"), enter))):
        size, words = len(block.text), block.text.count(" ") + 1
        features = {"any", f"words {min(words, 64).bit_length()}", f"linked {4 * block.linked // size}", f"within {innermost}"}
        features |= around
        if block.text[-1] in ".!?…:»”\"":
            features.add("ends as a sentence")
        if size < 300 and _HINTS.search(block.text):
            features.add("speaks of the site")
        if place == 0:
            features.add("first")
        if place == len(blocks) - 1:
            features.add("last")
        chain.append(features)
    return chain


def _marked(page: str) -> tuple[list[set[str]], list[int]]:
    """Features and labels of the blocks of a page that marks its main ones ``data-main``."""
    blocks = text_blocks(re.sub(r'(?:class="([^"]*)" )?data-main', r'class="\1 ismaintext"', page))
    chain = block_features(blocks)
    return [features - {"named ismaintext"} for features in chain], [int("named ismaintext" in features) for features in chain]


def _told_by_markup(page: str) -> tuple[list[Block], list[int]] | None:
    """Blocks and labels of a page with an article element, else nothing."""

    def enter(outside: tuple[bool, bool], element: Element) -> tuple[bool, bool]:
        aside = element.name in ASIDE or not ASIDE_NAMES.isdisjoint(element.words)
        return outside[0] or element.name in ARTICLE, outside[1] or aside

    blocks = text_blocks(page)
    places = carried(blocks, (False, False), enter)
    if not any(article for article, _ in places):
        return None
    return blocks, [int(article and not aside) for article, aside in places]


def fit_page_field(pages: list[str]) -> ChainField:
    """A field fitted to the shipped pages and to those of ``pages`` that their markup labels."""
    chains, labels = [], []
    for chain, truth in map(_marked, LABELLED_PAGES * SHIPPED_WEIGHT):
        chains.append(chain)
        labels.append(truth)
    for blocks, truth in filter(None, map(_told_by_markup, pages)):
        for hide in (frozenset(), ARTICLE | ASIDE):
            chains.append(block_features(blocks, hide))
            labels.append(truth)
    return fit_chain_field(chains, labels)


def main_text(page: str | None, field: ChainField) -> str:
    """The main blocks of a page, joined by blanks."""
    blocks = text_blocks(page)
    return " ".join(b.text for b, main in zip(blocks, field.decode(block_features(blocks, known=field.weights))) if main)


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    training_pages: int = TRAINING_PAGES,
    training_chars: int = TRAINING_CHARS,
) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    The text is empty for a null page and for one without main text. The
    field is fitted to about ``training_pages`` pages of at most
    ``training_chars`` characters, drawn by a hash of their ids, and then
    applied to all, whatever their length. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    share = min(1.0, training_pages / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000)
    short = drawn.where(F.length("html") <= training_chars).orderBy("page_id").limit(2 * training_pages)
    field = fit_page_field([r["html"] for r in short.select("html").collect()])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = pd.Series([main_text(page, field) for page in batch["html"]], batch.index, dtype=object)
            yield batch.drop(columns="html").assign(text=texts)

    kinds = dict(rows.dtypes)
    return rows.mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
