"""Extract the main text of web pages by labelling each block with a conditional random field (CRF).

The CRF is trained in a single process on a bounded sample of labelled pages, augmented by rendering their articles
in synthetic layouts (``page_layouts``). All weights are learned. Extraction requires no shuffle.
"""

import random
from collections.abc import Callable, Iterable, Sequence
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticketloom.llm.arrays import map_texts
from ticketloom.llm.block_features import block_features
from ticketloom.llm.crf import ChainCrf
from ticketloom.llm.frames import sample_training_rows, sanitize_text
from ticketloom.llm.html_blocks import Block, Page, parse_page
from ticketloom.llm.page_layouts import Layout
from ticketloom.operators.relational import with_column_evaluated_once
from ticketloom.sources.tables import open_table

TRAINING_PAGES = 600
TRAINING_BYTES = 8 << 20
TRAINING_LAYOUTS = 3000

_REGULARIZATION = 0.3
# Fallback vocabulary for synthetic articles when the sample contains no article text.
_PLACEHOLDER_WORDS = "lorem ipsum dolor sit amet, consectetur adipiscing elit.".split()


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_bytes: int = TRAINING_BYTES,
    layouts: int = TRAINING_LAYOUTS,
) -> ChainCrf:
    """Fit a CRF on at most ``max_pages`` pages and ``max_bytes`` of ``html``. ``main_text`` has one block per line.

    If ``main_text`` is null, labels are inferred for pages with a single article element containing only headings and
    paragraphs; other such pages are skipped. Duplicate pages count once. The articles are also rendered in ``layouts``
    random layouts, using placeholder text if there are no labelled pages.
    """
    pages = labelled_pages.select(
        sanitize_text("html").alias("html"), col("main_text").cast("string")
    )
    sample = (
        sample_training_rows(pages, "html", max_pages, max_bytes)
        .toArrow()
        .sort_by("html")
    )
    return fit_pages(
        zip(sample["html"].to_pylist(), sample["main_text"].to_pylist()), layouts
    )


def fit_pages(
    labelled_pages: Iterable[tuple[str, str | None]], layouts: int = TRAINING_LAYOUTS
) -> ChainCrf:
    """Like ``fit_extractor``, but fit on ``(html, main_text)`` pairs."""
    pages = [
        page
        for html, main_text in labelled_pages
        if (page := _label_page(html, main_text))
    ]
    articles = [
        [block.text for block in compress(page.blocks, labels)]
        for page, labels in pages
    ]
    filler_words = [
        word for lines in articles for line in lines for word in line.split()[:50]
    ] or _PLACEHOLDER_WORDS
    for seed in range(layouts):
        pages.append(
            _label_page(
                *Layout(seed, filler_words).around(
                    _sample_paragraphs(random.Random(-seed), articles, filler_words)
                )
            )
        )
    return ChainCrf.fit(
        [(block_features(page), labels) for page, labels in pages], _REGULARIZATION
    )


def extract_page_text(html: str, model: ChainCrf) -> str:
    """Return the blocks of a page that the model labels as main text, one per line."""
    page = parse_page(html)
    return "\n".join(
        block.text
        for block in compress(page.blocks, model.decode(block_features(page)))
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks that the model labels as main text, one per line in page order.

    Null or empty HTML and pages without main text produce an empty string. Each page is parsed independently and in
    full, however long, deeply nested or malformed, so duplicate rows get the same text and empty input gives empty
    output. An existing ``text`` column is replaced; other columns pass through.
    """
    return with_column_evaluated_once(
        pages, "text", _map_pages(lambda html: extract_page_text(html, model))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page. The table is unlabelled, so training labels come from article markup."""
    pages = open_table(spark, data_dir, "pages")
    model = fit_extractor(pages.withColumn("main_text", lit(None)))
    return extract_main_text(pages, model).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _map_pages(map_fn: Callable[[str], str]) -> Column:
    def map_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(map_fn, pages.to_pylist()), pa.string())

    return map_texts(sanitize_text("html"), lambda: map_batch, "string")


def _label_page(html: str, main_text: str | None) -> tuple[Page, list[bool]] | None:
    page = parse_page(html)
    if main_text is not None:
        return page, _labels_from_text(page.blocks, main_text)
    article_indices = [
        i for i, element in enumerate(page.elements) if element.tag == "article"
    ]
    labels = ["article" in block.ancestors for block in page.blocks]
    containers = [
        page.elements[page.elements[block.holder].block]
        for block in compress(page.blocks, labels)
    ]
    is_plain_article = all(
        element.tag[0] in "hp"
        and [element.parent] == article_indices
        and not element.names
        for element in containers
    )
    return (
        (page, labels)
        if is_plain_article and any(element.tag == "h1" for element in containers)
        else None
    )


def _labels_from_text(blocks: Sequence[Block], main_text: str) -> list[bool]:
    """Label blocks by sequence alignment with ``main_text``, so a teaser that repeats a line is not mislabelled."""
    labels = [False] * len(blocks)
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    for start, _, size in SequenceMatcher(
        None, [block.text for block in blocks], lines
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def _sample_paragraphs(
    rng: random.Random, articles: Sequence[list[str]], filler_words: Sequence[str]
) -> list[str]:
    """Sample a few lines from a random article, or generate random-length paragraphs from ``filler_words``."""
    count = rng.choice([1, 2, 3, 5, 8])
    if articles and rng.random() < 0.5 and (lines := rng.choice(articles)):
        return rng.sample(lines, min(count, len(lines)))
    texts = (
        " ".join(rng.choices(filler_words, k=int(2 ** rng.uniform(0, 7))))
        for _ in range(count)
    )
    return [text.rstrip(".,") + "." if rng.random() < 0.8 else text for text in texts]
