"""Parse HTML pages into leaf text blocks and compute a feature vector for each block."""

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from thinfile.llm.arrays import Ragged, ragged_indices, word_hashes

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr
ul""".split()

# Keywords in tag names, classes, ids and roles that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer
form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Keywords that indicate an article, and the broader set that indicates any kind of content.
ARTICLE_WORDS = ("article", "entry", "post", "story")
CONTENT_WORDS = (*ARTICLE_WORDS, "content", "main")

# Void elements, and elements that are skipped because their content is not prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_CELLS, _TERMS = ("td", "th"), ("dd", "dt")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": ("tr", *_CELLS),
}

# A tag path is a bitmask: one bit per block tag, two flags (boilerplate and form), and the rest for hashed names.
_TAG_INDEX = {tag: index for index, tag in enumerate(BLOCK_TAGS)}
FURNITURE = 1 << len(BLOCK_TAGS)
FORM = 2 << len(BLOCK_TAGS)
_FIRST_NAME_BIT = len(BLOCK_TAGS) + 2
_PATH_BITS = 96

_WORD_BUCKETS = 32
_STEPS = 4
_NUM_REGION_FEATURES = 13
NUM_FEATURES = (
    _PATH_BITS + len(BLOCK_TAGS) + 3 * _STEPS + _NUM_REGION_FEATURES + 7 + _WORD_BUCKETS
)

_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_RE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHARREF_RE = re.compile(r"&#([0-9]{9,})")
_MAX_LABEL_CHARS = 30


@dataclass(eq=False)
class Region:
    """The whole page, or an element whose tag or name indicates boilerplate, excluding any nested regions.

    Names can be misleading: ``content-sidebar-wrap`` contains the article. A region therefore only records features of
    its markup and contents, and classification is left to the model.
    """

    outer: "Region | None" = None
    by_tag: bool = False
    is_inline: bool = False
    furniture_share: float = 0.0
    names_content: bool = False
    holds_title: bool = False
    holds_article: bool = False
    holds_regions: bool = False
    prose: float = 0.0

    def traits(self, page_prose: float) -> tuple[float, ...]:
        """Return ``_NUM_REGION_FEATURES`` features in [0, 1] describing this region and its parent region."""
        parent = self.outer or self
        markup_features = (
            self.by_tag,
            self.is_inline,
            self.furniture_share,
            self.names_content,
        )
        content_features = (
            self.holds_title,
            self.holds_article,
            self.holds_regions,
            self.prose / page_prose,
        )
        parent_features = (
            parent.outer is not None,
            parent.by_tag,
            parent.furniture_share,
            parent.holds_title,
        )
        return (
            *markup_features,
            *content_features,
            *parent_features,
            parent.prose / page_prose,
        )


class Element(NamedTuple):
    """An open element with its sequence number, tag path, and the enclosing article's sequence number (0 if none).

    ``block_tag`` is the tag of the nearest block-level element, and ``depth`` is relative to the element's region.
    """

    tag: str
    block_tag: str
    number: int
    path: int
    article: int
    region: Region
    depth: int
    is_silent: bool = False


class Block(NamedTuple):
    """Text between two block boundaries, with the number of elements closed and opened since the previous block.

    An inline region splits the text into several blocks on the same ``line``. Concatenate their ``source`` to restore it.
    """

    text: str
    source: str
    line: int
    link_share: float
    element: Element
    parent: int
    grandparent: int
    closed: int
    opened: int

    @property
    def prose(self) -> float:
        """Number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


def _extract_name_words(attributes: dict) -> list[str]:
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return [
        word.lower()
        for word in _NAME_WORD_RE.findall(_MODIFIER_CLASS_RE.sub("", names))
    ]


def _make_child_element(
    parent: Element, tag: str, names: list[str], element_id: int
) -> Element:
    """Create a child of ``parent``, allowing for articles that have their own header or are inside a page-wide form."""
    is_inline = tag not in _TAG_INDEX
    is_article = tag in ("article", "main")
    words = {tag, *names}
    block_tag = parent.block_tag if is_inline else tag
    region = parent.region
    depth = parent.depth + 1
    path = parent.path | 1 << _TAG_INDEX[block_tag]
    for word in names:
        path |= 1 << _FIRST_NAME_BIT + zlib.crc32(word.encode()) % (
            _PATH_BITS - _FIRST_NAME_BIT
        )
    if parent.article or not words.isdisjoint(ARTICLE_WORDS):
        words.discard("header")
    if tag == "form":
        path |= FORM
    elif matched_words := words & BOILERPLATE_WORDS:
        region.holds_regions, boilerplate_ratio = True, sum(
            word in matched_words for word in names
        ) / max(len(names), 1)
        region = Region(
            region,
            tag in matched_words,
            is_inline,
            boilerplate_ratio,
            not words.isdisjoint(CONTENT_WORDS),
        )
        path, depth = path | FURNITURE, 0
    if is_article:
        path, region.holds_article = path & ~FORM, True
    return Element(
        tag,
        block_tag,
        element_id,
        path,
        parent.article or element_id * (tag == "article"),
        region,
        depth,
    )


class _BlockParser(HTMLParser):
    """HTML parser that tolerates missing or unmatched end tags and takes constant time per tag at any nesting depth."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks = []
        self.parts = []
        self.link_parts = []
        self.stack = [Element("body", "body", 0, 0, 0, Region(), 0)] * 3
        self.open_tags = Counter()
        self.elements = self.lines = self.link_depth = 0
        self.last_depth = self.least_depth = len(self.stack)

    def end_block(self, ends_line: bool = True) -> None:
        source, line, self.lines = (
            "".join(self.parts),
            self.lines,
            self.lines + ends_line,
        )
        if text := " ".join(source.split()):
            link_density = min(
                len(" ".join("".join(self.link_parts).split())) / len(text), 1
            )
            (grandparent, parent, element), depth = self.stack[-3:], len(self.stack)
            depth_deltas = (
                self.last_depth - self.least_depth,
                depth - self.least_depth,
            )
            block = Block(
                text,
                source,
                line,
                link_density,
                element,
                parent.number,
                grandparent.number,
                *depth_deltas,
            )
            self.blocks.append(block)
            self.last_depth = self.least_depth = depth
            element.region.prose += block.prose
            element.region.holds_title |= element.tag == "h1"
        if text or ends_line:
            self.parts, self.link_parts = [], []
        else:
            self.parts = [source[:1]]

    def _pop(self) -> str:
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        self.least_depth = min(self.least_depth, len(self.stack))
        if len(self.stack) < self.link_depth:
            self.link_depth = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in _TAG_INDEX
        attributes = {} if tag in ("html", "body") else dict(attrs)
        if (is_block or tag in ("br", "hr")) and not self.stack[-1].is_silent:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and self.stack[-1].block_tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()
        is_hidden = "hidden" in attributes or (
            "style" in attributes and _HIDDEN_STYLE_RE.search(attributes["style"] or "")
        )
        parent, names, self.elements = (
            self.stack[-1],
            _extract_name_words(attributes) if attributes else [],
            self.elements + 1,
        )
        if parent.is_silent or tag in _SKIPPED_TAGS or is_hidden:
            self._push(parent._replace(tag=tag, block_tag=tag, is_silent=True))
            return
        if is_block or not BOILERPLATE_WORDS.isdisjoint(names):
            self.end_block(ends_line=False)
            self._push(_make_child_element(parent, tag, names, self.elements))
        elif self.open_tags.get(tag):
            # Push a placeholder so that this element's end tag does not close an enclosing inline region with the same tag.
            self._push(parent._replace(tag=tag))
        if tag == "a" and "href" in attributes:
            self.link_depth = len(self.stack)

    def _push(self, element: Element) -> None:
        self.stack.append(element)
        self.open_tags[element.tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        while self.open_tags.get(tag):
            if not self.stack[-1].is_silent:
                self.end_block(ends_line=self.stack[-1].tag in _TAG_INDEX)
            if self._pop() == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].is_silent:
            self.parts.append(data)
            if self.link_depth:
                self.link_parts.append(data)

    def close(self) -> None:
        super().close()
        while self.stack[-1].is_silent:
            self._pop()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat unknown marked sections as comments, as browsers do. The standard parser raises on them."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range and decode to U+FFFD.
    parser.feed(
        _LONG_CHARREF_RE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    parser.close()
    return parser.blocks


def join_block_text(blocks: Iterable[Block]) -> str:
    """Concatenate the text of a page's retained blocks, with a newline between blocks on different lines."""
    lines = (
        "".join(block.source for block in group)
        for _, group in itertools.groupby(blocks, lambda block: block.line)
    )
    return "\n".join(" ".join(line.split()) for line in lines)


def sum_prose_by_key(blocks: Sequence[Block], keys: Sequence[int]) -> Counter:
    """Sum non-link text length by key (one key per block), skipping blocks whose markup indicates boilerplate."""
    totals = Counter()
    for block, key in zip(blocks, keys):
        if not block.element.path & FURNITURE:
            totals[key] += block.prose
    return totals


def _context_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Return the region features and three non-link text ratios for each block of a page.

    The first two ratios are the fractions of the region's text up to two levels below the block's parent and
    grandparent. The third is the fraction of the page's text inside articles.
    """
    subtree_ratios = Counter()
    page_prose = sum(block.prose for block in blocks) or 1
    for block in blocks:
        for ancestor in {block.parent, block.grandparent}:
            subtree_ratios[block.element.region, ancestor] += block.prose / (
                block.element.region.prose or 1
            )
    article_ratio = (
        sum(block.prose for block in blocks if block.element.article) / page_prose
    )
    regions = [block.element.region for block in blocks]
    region_features = {region: region.traits(page_prose) for region in set(regions)}
    return [
        (
            *region_features[region],
            subtree_ratios[region, block.parent],
            subtree_ratios[region, block.grandparent],
            article_ratio,
        )
        for block, region in zip(blocks, regions)
    ]


def _is_boilerplate_label(text: str) -> bool:
    """Return whether the text is short and contains a boilerplate keyword, such as '3 Comments'."""
    return len(text) <= _MAX_LABEL_CHARS and not BOILERPLATE_WORDS.isdisjoint(
        _NAME_WORD_RE.findall(text.lower())
    )


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> Ragged:
    """Return ``NUM_FEATURES`` features per block: tag path, block tag, DOM context, text statistics and hashed words."""
    blocks = [block for page in pages for block in page]
    path_bytes = b"".join(
        block.element.path.to_bytes(_PATH_BITS // 8) for block in blocks
    )
    depth_features = np.array(
        [(block.closed, block.opened, block.element.depth) for block in blocks], int
    )
    text_features = [
        (
            block.link_share,
            block.text.endswith((".", "!", "?")),
            _is_boilerplate_label(block.text),
        )
        for block in blocks
    ]
    words = word_hashes(pa.array([block.text for block in blocks], pa.large_string()))
    flat_indices = ragged_indices(words.sizes)[0] * _WORD_BUCKETS + (
        words.values % _WORD_BUCKETS
    ).view(np.int64)
    word_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    columns = [
        np.unpackbits(np.frombuffer(path_bytes, np.uint8)).reshape(-1, _PATH_BITS),
        np.eye(len(BLOCK_TAGS))[
            [_TAG_INDEX[block.element.block_tag] for block in blocks]
        ],
        np.eye(_STEPS)[np.minimum(depth_features, _STEPS - 1)].reshape(-1, 3 * _STEPS),
        np.reshape(
            [row for page in pages for row in _context_features(page)],
            (-1, _NUM_REGION_FEATURES + 3),
        ),
        np.reshape(text_features, (-1, 3)),
        np.minimum(np.log1p(words.sizes) / 4, 1)[:, None],
        word_counts / (words.sizes[:, None] + 4),
    ]
    return Ragged.of_sizes(
        np.concatenate(columns, axis=1, dtype=np.float32), list(map(len, pages))
    )
