"""Block features for the extractor, built from a block's text and its ancestors' tags, names and subtree statistics.

No class or id names are hard-coded. Each of their words is a feature with a learned weight. A separate weight applies
on elements that wrap the page title, where even a name like 'sidebar' describes the layout rather than the element.
"""

from bisect import bisect
from dataclasses import dataclass

from ticketloom.llm.crf import Features
from ticketloom.llm.html_blocks import Block, Page

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_SENTENCE_ENDS = tuple(".!?…。")
# Word-count boundaries of the block size buckets.
_SIZES = (2, 9, 30)
# Semantic HTML tags that divide a page into sections, and tags that only structure text.
_SECTIONS = frozenset(
    "article aside button dialog footer form header label main menu nav search".split()
)
_TEXT_TAGS = frozenset(
    (
        *_HEADINGS,
        *"blockquote dd dl dt li ol p pre table tbody td th thead tr ul".split(),
    )
)
# Names are truncated to this prefix length, so that 'comments' and 'commentlist' share a weight.
_STEM_LETTERS = 5
# Number of nearest named ancestors whose names are included in a block's features.
_NAMED_ANCESTORS = 3


@dataclass(slots=True)
class _SubtreeStats:
    """Content statistics for an element and its descendants."""

    prose: float = 0
    links: float = 0
    blocks: int = 0
    first: int = 0
    has_title: bool = False


def block_features(page: Page) -> list[Features]:
    """Extract the features of each block, in time linear in the page size."""
    if not page.blocks:
        return []
    title_index = _find_title_index(page.blocks)
    subtrees = _compute_subtree_stats(page, title_index)
    articles = (
        stats
        for element, stats in zip(page.elements, subtrees)
        if element.tag == "article" and stats.prose > stats.links
    )
    main_article = max(
        articles, key=lambda stats: (stats.has_title, stats.prose), default=None
    )
    contexts = _compute_element_contexts(page, subtrees, main_article)
    page_type = (
        "unmarked"
        if main_article is None
        else f"marked titled={main_article.has_title} share={_prose_share_bucket(main_article, subtrees)}"
    )

    def extract_features(index: int, block: Block) -> Features:
        section, in_main_article, container, name_features = contexts[block.holder]
        size_bucket = bisect(_SIZES, block.text.count(" "))
        link_bucket = round(2 * block.link_share)
        is_sentence = block.text.endswith(_SENTENCE_ENDS)
        title_offset = (
            "untitled" if title_index is None else max(-1, min(index - title_index, 2))
        )
        return [
            f"{page_type} in_chief={in_main_article}",
            f"section={section} in_chief={in_main_article}",
            f"section={section} tag={block.tag} sentence={is_sentence}",
            f"box={container}",
            f"box={container} in_chief={in_main_article}",
            f"tag={block.tag}",
            f"tag={block.tag} is_title={index == title_index} box={container}",
            f"holder={page.elements[block.holder].tag}",
            f"size={size_bucket} in_chief={in_main_article}",
            f"links={link_bucket} in_chief={in_main_article}",
            f"side={title_offset} in_chief={in_main_article}",
            f"copyright={'©' in block.text} in_chief={in_main_article}",
            f"last={index == len(page.blocks) - 1} first={index == 0} in_frame={in_main_article or container == 'frame'}",
            *(f"in={tag}" for tag in sorted(block.ancestors & _SECTIONS)),
            *(
                feature
                for ancestor_features in name_features
                for feature in ancestor_features
            ),
        ]

    return [extract_features(index, block) for index, block in enumerate(page.blocks)]


def _find_title_index(blocks: list[Block]) -> int | None:
    """Return the index of the heading with the most prose before the next of equal or higher rank, weighted by rank."""
    best, prose_by_rank = (0.0, None), [0.0] * len(_HEADINGS)
    for index, block in reversed(list(enumerate(blocks))):
        prose_chars = len(block.text) * (1 - block.link_share)
        prose_by_rank = [chars + prose_chars for chars in prose_by_rank]
        if block.tag in _HEADINGS and prose_chars:
            rank = _HEADINGS.index(block.tag)
            best = max(best, (prose_by_rank[rank] / 30**rank, index))
            prose_by_rank[rank:] = [0.0] * (len(_HEADINGS) - rank)
    return best[1]


def _compute_subtree_stats(page: Page, title_index: int | None) -> list[_SubtreeStats]:
    subtrees = [_SubtreeStats(first=len(page.blocks)) for _ in page.elements]

    def merge_stats(acc: _SubtreeStats, other: _SubtreeStats) -> None:
        acc.prose, acc.links, acc.blocks = (
            acc.prose + other.prose,
            acc.links + other.links,
            acc.blocks + other.blocks,
        )
        acc.first, acc.has_title = (
            min(acc.first, other.first),
            acc.has_title or other.has_title,
        )

    for index, block in enumerate(page.blocks):
        link_chars = len(block.text) * block.link_share
        merge_stats(
            subtrees[block.holder],
            _SubtreeStats(
                len(block.text) - link_chars, link_chars, 1, index, index == title_index
            ),
        )
    for element, stats in zip(page.elements[:0:-1], subtrees[:0:-1]):
        merge_stats(subtrees[element.parent], stats)
    return subtrees


def _compute_element_contexts(
    page: Page, subtrees: list[_SubtreeStats], main_article: _SubtreeStats | None
) -> list[tuple[str, bool, str, tuple]]:
    """Return each element's nearest section, whether it is in the main article, nearest container and name features."""
    contexts = [("", False, "frame", ())]
    for index, (element, stats) in enumerate(zip(page.elements[1:], subtrees[1:]), 1):
        section, in_main_article, container, name_features = contexts[element.parent]
        if not stats.blocks:
            contexts.append(contexts[0])
            continue
        first_block = page.blocks[stats.first]
        is_wrapper = (stats.has_title and stats.blocks > 1) or stats.blocks == subtrees[
            0
        ].blocks
        if element.tag in _SECTIONS:
            section = (
                f"{element.tag} frame={is_wrapper} linked={stats.links >= stats.prose}"
            )
        if element.block == index and (element.names or element.tag not in _TEXT_TAGS):
            content = f"headed={first_block.tag in _HEADINGS} linked={3 * stats.links > stats.prose} share={_prose_share_bucket(stats, subtrees)}"
            container = (
                "frame" if is_wrapper else f"named={bool(element.names)} {content}"
            )
        if element.names:
            # An id that only repeats the element's heading says nothing about its role.
            is_anchor = (
                first_block.tag in _HEADINGS
                and first_block.text.lower().split() == list(element.names)
            )
            role = "frame" if is_wrapper else "anchor" if is_anchor else "box"
            stems = sorted({name[:_STEM_LETTERS] for name in element.names})
            name_features = (
                (f"{role} {element.tag}", *(f"{role}.{stem}" for stem in stems)),
                *name_features[: _NAMED_ANCESTORS - 1],
            )
        contexts.append(
            (
                section,
                in_main_article or stats is main_article,
                container,
                name_features,
            )
        )
    return contexts


def _prose_share_bucket(stats: _SubtreeStats, subtrees: list[_SubtreeStats]) -> int:
    """Bucket a subtree's share of the page's prose: 0 below 20%, 1 below 60%, otherwise 2."""
    return (5 * stats.prose >= subtrees[0].prose) + (
        5 * stats.prose >= 3 * subtrees[0].prose
    )
