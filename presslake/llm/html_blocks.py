"""Parse HTML into blocks of visible text, annotated with metadata from the markup."""

import re
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
PAGE_TAGS = frozenset(["", "body", "html"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords matched against tags, classes, ids and roles. Boilerplate may contain articles that are
# not the main content, whereas headers and forms sometimes wrap the main article.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising aside breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "widget".split()
)
HEADER_NAMES = frozenset("banner header masthead toolbar topbar".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER = re.compile(
    r"\b(?:has|with|no|category|tag)[-_]\S+|(?<!\S)\S+-(?:open|closed)\b"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Zone(IntEnum):
    """Page region inferred from a block's ancestors, ordered from boilerplate to main content."""

    BESIDE = -3
    FRAME = -2
    FORM = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``parent`` is the id of the element enclosing the block's element. ``headlined`` is true if the
    block follows an ``h1`` and is inside that heading's parent.
    """

    text: str
    tag: str
    parent: int
    zone: Zone
    headlined: bool
    link_share: float


class _Element(NamedTuple):
    """An open element and its inherited state. ``block_depth`` indexes the innermost open block."""

    tag: str
    number: int
    block_depth: int
    zone: Zone = Zone.UNMARKED
    in_content: bool = False
    headlined: bool = False
    unseen: bool = False
    linked: bool = False


def parse_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML never raises: unclosed elements are closed as in a browser, and unmatched end
    tags are ignored. A single ``<br>`` becomes a space, and two in a row end the block.

    A class such as ``sidebar-right`` may describe the page layout rather than its element. If no
    content is found, the page is parsed again, ignoring the classes, ids and roles of the elements
    enclosing the first article headline.
    """
    parser = _BlockParser()
    blocks = parser.read(html or "")
    if parser.around_headline and all(block.zone <= Zone.UNMARKED for block in blocks):
        return _BlockParser(nameless=parser.around_headline).read(html)
    return blocks


class _BlockParser(HTMLParser):
    """Parser for a single page. ``nameless`` and ``around_headline`` are sets of element ids."""

    def __init__(self, nameless: frozenset[int] = frozenset()) -> None:
        super().__init__()
        self.around_headline: frozenset[int] = frozenset()
        self._nameless = nameless
        self._blocks: list[Block] = []
        self._open = [_Element("", 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[str, _Element]] = []
        self._n_elements = 0
        self._after_break = False

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self.end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
            tags_to_close = IMPLICIT_END_TAGS.get(tag, ())
            while (
                innermost := self._open[self._open[-1].block_depth].tag
            ) in tags_to_close:
                self._close(innermost)
        elif tag == "a":
            self.handle_endtag("a")
        if tag == "h1" and self._open[-1].tag not in PAGE_TAGS:
            self._open[-1] = self._open[-1]._replace(headlined=True)
            if self._depths["article"] and not self.around_headline:
                self.around_headline = frozenset(
                    element.number for element in self._open
                )
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self._element(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        if not depths or tag in PAGE_TAGS:
            return
        if depths[-1] > self._open[-1].block_depth:
            self._close(tag)
        elif tag in BLOCK_TAGS or self._open[depths[-1]].unseen or tag == "a":
            self.end_block()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._runs.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def parse_html_declaration(self, start: int) -> int:
        """Treat ``<![`` as a comment, as browsers do. Some ``HTMLParser`` versions raise on it."""
        if self.rawdata.startswith("<![", start):
            return self.parse_bogus_comment(start)
        return super().parse_html_declaration(start)

    def updatepos(self, start: int, end: int) -> int:
        """Skip position tracking, since line numbers are never used."""
        return end

    def end_block(self) -> None:
        runs, self._runs, self._after_break = self._runs, [], False
        if not runs or not (text := " ".join("".join(run for run, _ in runs).split())):
            return
        run_sizes = [(len(run.strip()), element) for run, element in runs]
        link_chars = sum(size for size, element in run_sizes if element.linked)
        _, dominant = max(run_sizes, key=lambda pair: pair[0])
        depth = self._open[-1].block_depth
        parent = self._open[self._open[max(depth - 1, 0)].block_depth].number
        link_density = link_chars / sum(size for size, _ in run_sizes)
        tag = self._open[depth].tag
        self._blocks.append(
            Block(text, tag, parent, dominant.zone, dominant.headlined, link_density)
        )

    def _line_break(self) -> None:
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its descendants."""
        if depths := self._depths[tag]:
            depth = depths[-1]
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        self._n_elements += 1
        names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        if self._n_elements in self._nameless:
            names = ""
        zone = _resolve_zone(tag, _zone_from_names(tag, names), parent)
        hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style") or ""
        )
        return _Element(
            tag,
            self._n_elements,
            len(self._open) if tag in BLOCK_TAGS else parent.block_depth,
            zone,
            parent.in_content or zone > Zone.UNMARKED,
            parent.headlined,
            parent.unseen
            or tag in NON_TEXT_TAGS
            or bool(hidden and tag not in PAGE_TAGS),
            parent.linked or (tag == "a" and "href" in attributes),
        )


@lru_cache(maxsize=4096)
def _zone_from_names(tag: str, names: str) -> Zone:
    """Infer a zone from an element's tag, class, id and role, ignoring page-level elements."""
    if tag in PAGE_TAGS:
        return Zone.UNMARKED
    if tag == "main":
        return Zone.MAIN
    words = {tag, *map(str.lower, _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names)))}
    if words & BOILERPLATE_NAMES:
        return Zone.BESIDE
    if tag == "article":
        return Zone.ARTICLE
    if words & HEADER_NAMES:
        return Zone.FRAME
    if "form" in words:
        return Zone.FORM
    return Zone.MAIN if words & CONTENT_NAMES else Zone.UNMARKED


def _resolve_zone(tag: str, own_zone: Zone, parent: _Element) -> Zone:
    """Combine an element's own zone with the zone inherited from its parent."""
    if own_zone < Zone.UNMARKED:
        return min(own_zone, parent.zone)
    if tag == "main" or parent.zone >= Zone.UNMARKED:
        return max(own_zone, parent.zone)
    if parent.zone == Zone.FORM and own_zone > Zone.UNMARKED and not parent.in_content:
        return own_zone
    is_headline = tag in HEADING_TAGS and parent.in_content
    if parent.zone == Zone.FRAME and (own_zone == Zone.ARTICLE or is_headline):
        return Zone.ARTICLE
    return parent.zone
