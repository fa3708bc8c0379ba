"""Parse an HTML page into text lines and classify each line by its markup."""

import re
import zlib
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Line roles, from boilerplate (FURNITURE) to most likely main content.
FURNITURE, LOOSE, PROSE, ARTICLE_PROSE = range(4)
# Page zones, from least to most likely to contain the main text.
HIDDEN, CHROME, PAGE, MAIN, ARTICLE = range(5)

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS.union("blockquote caption figcaption p pre".split())
PROSE_TAGS = PARAGRAPH_TAGS.union("dd dt li td th".split())
BLOCK_TAGS = BOILERPLATE_TAGS.union(
    PROSE_TAGS,
    "address article body center details div dl fieldset figure hgroup hr html main ol section "
    "summary table tbody tfoot thead tr ul".split(),
)
# Open elements that a start tag implicitly closes. Every block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Boilerplate tags and keywords that are also used for whole-page wrappers containing the article.
LAYOUT_KEYWORDS = set("form header menu modal sidebar toolbar widget".split())
# Generic words to ignore in an id, such as "section" in "comments-section".
GENERIC_KEYWORDS = set(
    "area article articles bar block box buttons container links list post posts reader section "
    "slot stories user wrap wrapper".split()
)
# Classes that describe a layout, topic or setting: "has-sidebar", "tag-social", "comments-open".
DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(has|is|with|without|no|tag|category)[-_].*"
    r"|.*(ads|comments|share|sidebar)[-_](open|closed|enabled|disabled|on|off)"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
INVISIBLE_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integers with thousands of digits. Eight digits already exceed every code point.
LONG_CHAR_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
LINK_DENSITY_THRESHOLD = 0.7
# Minimum length, and ratio to the other text, for paragraphs to override the markup.
MIN_UNMARKED_CHARS = 200
MIN_UNMARKED_RATIO = 3


class Line(NamedTuple):
    """One block of text. ``key`` is a hash of the text and its tag path."""

    text: str
    key: int
    role: int


@dataclass
class _Region:
    """A page region identified by an element's markup, with character counts for its text.

    Attributes:
        zone: the zone its markup declares, later replaced by the resolved zone.
        signs: the tags and keywords that mark it as boilerplate.
        is_doubtful: whether it has boilerplate signals too weak to act on without other pages.
    """

    outer: "_Region | None"
    zone: int
    signs: Set[str] = frozenset()
    is_doubtful: bool = False
    prose_chars: int = 0
    article_chars: int = 0

    @property
    def may_wrap(self) -> bool:
        return self.zone == CHROME and self.signs <= LAYOUT_KEYWORDS


class _Element(NamedTuple):
    tag: str
    region: _Region
    path: int
    block_depth: int
    is_muted: bool


class _Block(NamedTuple):
    text: str
    element: _Element
    is_links: bool

    @property
    def n_chars(self) -> int:
        return 0 if self.is_links else len(self.text)

    @property
    def prose_chars(self) -> int:
        return self.n_chars if self.element.tag in PROSE_TAGS else 0


def parse_lines(html: str) -> list[Line]:
    """Return visible text blocks in document order, decoding entities and collapsing whitespace."""
    parser = _TextBlockParser()
    parser.feed(LONG_CHAR_REFERENCE_PATTERN.sub(r"&#\1", html))
    parser.close()
    _resolve_region_zones(parser.regions, parser.blocks)
    main_zone = _find_main_zone(parser.blocks)
    return [
        Line(
            b.text,
            zlib.crc32(b.text.encode(), b.element.path),
            _classify_block(b, main_zone),
        )
        for b in parser.blocks
    ]


def _resolve_region_zones(regions: list[_Region], blocks: list[_Block]) -> None:
    """Resolve each region's zone in place, reclassifying boilerplate that wraps the main text."""
    root, *descendants = regions
    for block in blocks:
        region = block.element.region
        region.prose_chars += (
            block.n_chars if region.zone == ARTICLE else block.prose_chars
        )
    for region in reversed(descendants):
        if region.zone == ARTICLE:
            region.article_chars = region.prose_chars
        if region.zone > CHROME or region.may_wrap:
            region.outer.prose_chars += region.prose_chars
            region.outer.article_chars += region.article_chars
    for region in descendants:
        is_content_header = region.signs == {"header"} and region.outer.zone >= MAIN
        if is_content_header or region.may_wrap and _is_content_wrapper(region, root):
            region.zone = PAGE
        if region.zone == MAIN or min(region.zone, region.outer.zone) > CHROME:
            region.zone = max(region.zone, region.outer.zone)
        else:
            region.zone = min(region.zone, CHROME)


def _is_content_wrapper(region: _Region, root: _Region) -> bool:
    outside_chars = root.prose_chars - region.prose_chars
    if not root.article_chars:
        return _paragraphs_dominate(region.prose_chars, outside_chars)
    has_most_article_text = 2 * region.article_chars > root.article_chars
    return has_most_article_text and not _paragraphs_dominate(
        outside_chars, region.article_chars
    )


def _paragraphs_dominate(paragraph_chars: int, other_chars: int) -> bool:
    return paragraph_chars >= max(MIN_UNMARKED_CHARS, MIN_UNMARKED_RATIO * other_chars)


def _find_main_zone(blocks: list[_Block]) -> int:
    """Return the innermost zone with text, unless the surrounding paragraphs outweigh it."""
    text_chars = [0] * (ARTICLE + 1)
    prose_chars = [0] * (ARTICLE + 1)
    for block in blocks:
        text_chars[block.element.region.zone] += len(block.text)
        prose_chars[block.element.region.zone] += block.prose_chars
    marked_chars = text_chars[MAIN] + text_chars[ARTICLE]
    if not marked_chars or _paragraphs_dominate(prose_chars[PAGE], marked_chars):
        return PAGE
    return ARTICLE if text_chars[ARTICLE] >= max(prose_chars[MAIN], 1) else MAIN


def _classify_block(block: _Block, main_zone: int) -> int:
    """Return a block's role. Ambiguous blocks are ``LOOSE``: kept unless a neighbour has them."""
    region = block.element.region
    tag = block.element.tag
    is_menu_item = block.is_links and main_zone == PAGE and tag not in PARAGRAPH_TAGS
    if region.zone < main_zone or is_menu_item:
        return FURNITURE
    is_ambiguous = region.is_doubtful or region.zone > main_zone
    if tag not in PROSE_TAGS or is_ambiguous or block.is_links and main_zone < ARTICLE:
        return LOOSE
    return ARTICLE_PROSE if main_zone > PAGE else PROSE


def _tokenize_names(attr_value: str | None) -> set[str]:
    names = (
        name
        for name in (attr_value or "").split()
        if not DESCRIPTIVE_CLASS_PATTERN.fullmatch(name)
    )
    return {word.lower() for name in names for word in NAME_WORD_PATTERN.findall(name)}


def _build_element_regions(
    tag: str, attributes: dict, parent: _Region
) -> list[_Region]:
    """Return the nested regions that an element opens, outermost first."""
    if parent.zone == HIDDEN or tag in ("html", "body"):
        return []
    is_invisible = "hidden" in attributes or INVISIBLE_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    if tag in HIDDEN_TAGS or is_invisible:
        return [_Region(parent, HIDDEN)]
    if tag == "main" or attributes.get("role") == "main":
        return [_Region(parent, MAIN)]
    markers = {tag} & BOILERPLATE_TAGS
    regions = [parent]
    if attributes:
        markers |= BOILERPLATE_KEYWORDS & (
            _tokenize_names(attributes.get("class"))
            | _tokenize_names(attributes.get("role"))
        )
        # Ids are often title slugs, such as "related-work", so every non-generic word must match.
        id_words = _tokenize_names(attributes.get("id")) - GENERIC_KEYWORDS
        if id_words <= BOILERPLATE_KEYWORDS and tag not in HEADING_TAGS:
            markers |= id_words
        elif id_words & BOILERPLATE_KEYWORDS:
            regions.append(_Region(parent, PAGE, is_doubtful=True))
    if markers:
        regions.append(_Region(regions[-1], CHROME, markers))
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        regions.append(_Region(regions[-1], ARTICLE))
    return regions[1:]


class _TextBlockParser(HTMLParser):
    """Collects text blocks, tolerating missing and unmatched end tags as a browser does."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.regions = [_Region(None, PAGE)]
        self._open = [_Element("", self.regions[0], 0, 0, False)]
        self._depths = defaultdict(list)
        self._pieces, self._link_chars = [], 0

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_link_dense = self._link_chars > LINK_DENSITY_THRESHOLD * (
                    len(text) - text.count(" ")
                )
                self.blocks.append(_Block(text, self._block(), is_link_dense))
            self._pieces, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._block().tag == "p" or self._block().tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_from(self._block().block_depth)
        elif tag == "br":
            self._pieces.append(" ")
        if tag not in VOID_TAGS:
            parent, depth = self._open[-1], len(self._open)
            # Inside code, classes such as "comment" are only used for syntax highlighting.
            attributes = (
                {} if self._depths["pre"] or self._depths["code"] else dict(attrs)
            )
            new_regions = _build_element_regions(tag, attributes, parent.region)
            self.regions += new_regions
            region = new_regions[-1] if new_regions else parent.region
            if tag in BLOCK_TAGS:
                path_hash = zlib.crc32(tag.encode(), parent.path)
                self._open.append(
                    _Element(tag, region, path_hash, depth, region.zone == HIDDEN)
                )
            else:
                # Exclude inline boilerplate from the enclosing block's text.
                skip_text = parent.is_muted or any(
                    r.zone <= CHROME for r in new_regions
                )
                self._open.append(
                    _Element(tag, region, parent.path, parent.block_depth, skip_text)
                )
            self._depths[tag].append(depth)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        if depths := self._depths[tag]:
            if (
                tag in BLOCK_TAGS
                or tag in HIDDEN_TAGS
                or depths[-1] > self._open[-1].block_depth
            ):
                self._close_from(depths[-1])

    def handle_data(self, data):
        if not self._open[-1].is_muted:
            self._pieces.append(data)
            if self._depths["a"]:
                self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i, report=True):
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()
