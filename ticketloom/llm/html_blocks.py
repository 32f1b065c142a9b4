"""Parse an HTML page into leaf DOM blocks: the runs of visible text between block-level tags, with their ancestors."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements, grouped by how browsers render them.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "iframe noscript object script select style svg template textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block-level tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element.

    ``names`` holds the tokens of its class, id and role. ``parent`` and ``block`` are indices into ``Page.elements``.
    """

    tag: str
    names: tuple[str, ...]
    parent: int
    block: int
    ancestors: frozenset[str]
    is_visible: bool


@dataclass(frozen=True, slots=True)
class Block:
    """A run of visible text.

    ``tag`` is the tag of the nearest block-level ancestor. ``holder`` is the index of the innermost element that
    contains all of the text.
    """

    text: str
    tag: str
    ancestors: frozenset[str]
    link_share: float
    holder: int


@dataclass(frozen=True)
class Page:
    """A parsed page's blocks and elements, in document order. The first element is a synthetic root."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML into blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but HTMLParser rejects unknown ones. The trailing tag flushes buffered
    # text. Calling close() instead would rescan an unterminated tag or comment from each of its characters.
    parser.feed(html.replace("<![", "<!") + "<hr>")
    parser.end_block()
    return Page(parser.blocks, parser.elements)


class _BlockParser(HTMLParser):
    """An HTML parser that tracks the stack of open elements and tolerates missing, stray or misnested end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", (), 0, 0, frozenset(), is_visible=True)]
        self._open = [0]
        self._open_by_tag: defaultdict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[str, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                enclosing_tag := self._block_tag()
            ) == "p" or enclosing_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(enclosing_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent = self.elements[self._open[-1]]
        index = len(self.elements)
        attributes = dict(attrs)
        is_new_ancestor = (
            tag in _BLOCK_TAGS or tag == "a"
        ) and tag not in parent.ancestors
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        element = Element(
            tag,
            _names(attributes),
            self._open[-1],
            index if tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS else parent.block,
            parent.ancestors | {tag} if is_new_ancestor else parent.ancestors,
            parent.is_visible and tag not in _INVISIBLE_TAGS and not is_hidden,
        )
        self.elements.append(element)
        self._open_by_tag[tag].append(index)
        self._open.append(index)

    def handle_endtag(self, tag: str) -> None:
        if not (open_indices := self._open_by_tag[tag]):
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
        # An inline end tag never closes a block.
        if (
            tag in _BLOCK_TAGS
            or tag in _INVISIBLE_TAGS
            or open_indices[-1] > self.elements[self._open[-1]].block
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.elements[self._open[-1]].is_visible:
            self._runs.append((data, self._open[-1]))

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        if text := " ".join("".join(data for data, _ in runs).split()):
            nonblank_runs = [(len(data), index) for data, index in runs if data.strip()]
            link_chars = sum(
                length
                for length, index in nonblank_runs
                if "a" in self.elements[index].ancestors
            )
            (_, first_index), (_, last_index) = nonblank_runs[0], nonblank_runs[-1]
            block = self.elements[self.elements[first_index].block]
            container_index = (
                first_index
                if first_index == last_index
                else self.elements[first_index].block
            )
            link_density = link_chars / sum(length for length, _ in nonblank_runs)
            self.blocks.append(
                Block(text, block.tag, block.ancestors, link_density, container_index)
            )

    def _block_tag(self) -> str:
        return self.elements[self.elements[self._open[-1]].block].tag

    def _close(self, tag: str) -> None:
        while True:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_by_tag[closed_tag].pop()
            if closed_tag == tag:
                return


def _names(attributes: dict[str, str | None]) -> tuple[str, ...]:
    attribute_text = (
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        if attributes
        else ""
    )
    return tuple(word.lower() for word in _NAME_WORD.findall(attribute_text))
