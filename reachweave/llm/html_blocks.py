"""Split a web page into leaf text blocks and build a feature vector for each block."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np

# HTML elements grouped by how they affect block splitting.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
INVISIBLE_TAGS = frozenset("audio canvas object select svg template video".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)

# Open elements that each start tag implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords in class, id and role attributes that indicate the purpose of a page section.
HINT_KEYWORDS = {
    "content": "article content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination",
    "header": "banner header masthead topbar",
    "footer": "contentinfo copyright foot footer legal",
    "sidebar": "aside complementary recommended related side sidebar widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads adsense advert advertisement advertising promo sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe",
    "comment": "comment comments discussion replies reply respond responses",
}

# Tags encoded in the tag-path vector. All other tags are ignored.
PATH_TAGS = "article main nav header footer aside form section table li blockquote figure".split()
PATH_BIT = {
    name: 1 << bit
    for bit, name in enumerate([*PATH_TAGS, *(f".{hint}" for hint in HINT_KEYWORDS)])
}
LEAF_TAG_GROUPS = ("p", "h1", "h2", "h3 h4 h5 h6", "li dt dd", "div", "td th", "pre")
LEAF_TAG_INDEX = {
    tag: index for index, tags in enumerate(LEAF_TAG_GROUPS) for tag in tags.split()
}
WORD_HASH_BUCKETS = 32

# Matches a comment, start or end tag, or declaration without backtracking. End of input terminates any of them.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}

# No code point has this many digits, and thousands of digits exceed Python's integer conversion limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_HINT_BIT = {
    word: PATH_BIT[f".{hint}"]
    for hint, words in HINT_KEYWORDS.items()
    for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Class names such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|layout)[-_]\S+|[-_](?:with|and)[-_]\S+"
)


@dataclass(eq=False)
class Element:
    """A parsed HTML element.

    `path` is a bitmask of all tags and hints from the root down; `nearest` holds only the bits of the
    innermost element that sets any. `box` is the element itself if block-level, otherwise its enclosing
    block-level element. `prose` counts its characters outside links.
    """

    tag: str
    parent: Element | None
    path: int = 0
    nearest: int = 0
    unseen: bool = False
    articles: int = 0
    box: Element | None = None
    prose: int = 0
    has_title: bool = False


class Block(NamedTuple):
    """Text between two block boundaries. `climbed` and `descended` count nesting levels from the previous block."""

    text: str
    element: Element
    linked_share: float
    climbed: int
    descended: int


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed.

    A single `<br>` becomes a space and two end the block. Unclosed and unmatched tags are tolerated.
    """
    parser = _BlockParser()
    position = 0
    html = _OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html)
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.text(html[position : markup.start()])
        (is_end, name, attributes), position = markup.groups(""), markup.end()
        tag = name.lower()
        if is_end:
            parser.end_tag(tag)
        elif tag in RAW_TEXT_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            )
        elif tag:
            parser.start_tag(tag, attributes)
    parser.text(html[position:])
    return parser.finish()


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build a feature vector per block from its tag path, leaf tag, shape and context, and hashed bag of words."""
    bits = np.array(list(PATH_BIT.values()))
    paths = (
        np.array([(block.element.path, block.element.nearest) for block in blocks])[
            :, :, None
        ]
        & bits
    )
    leaf_one_hot = np.eye(len(LEAF_TAG_GROUPS) + 1)[
        [LEAF_TAG_INDEX.get(block.element.box.tag, -1) for block in blocks]
    ]

    block_words = [
        block.text.encode(errors="replace").lower().split() for block in blocks
    ]
    counts = np.array([len(words) for words in block_words])
    buckets = (
        np.fromiter(
            (crc32(word) for words in block_words for word in words),
            np.int64,
            counts.sum(),
        )
        % WORD_HASH_BUCKETS
    )
    rows = np.repeat(np.arange(len(blocks)), counts)
    bag_of_words = np.bincount(
        rows * WORD_HASH_BUCKETS + buckets, minlength=len(blocks) * WORD_HASH_BUCKETS
    ).reshape(-1, WORD_HASH_BUCKETS)

    page_prose_chars = (
        sum(len(block.text) * (1 - block.linked_share) for block in blocks) + 1
    )
    shape_features = [
        _extract_shape_features(block, page_prose_chars) for block in blocks
    ]
    features = [
        paths.reshape(len(blocks), -1) > 0,
        leaf_one_hot,
        shape_features,
        bag_of_words / (counts[:, None] + 5),
    ]
    return np.concatenate(features, axis=1, dtype=np.float32)


def _extract_shape_features(block: Block, page_prose_chars: float) -> tuple[float, ...]:
    parent = block.element.box.parent or block.element.box
    grandparent = parent.parent or parent
    return (
        min(math.log(len(block.text)) / 6, 1.2),
        block.linked_share,
        block.text[-1] in ".!?。",
        "©" in block.text,
        block.climbed >= 2,
        block.climbed >= 3,
        block.descended >= 2,
        block.descended >= 3,
        max(min(block.descended - block.climbed, 4), -4) / 2,
        block.element.articles > 1,
        parent.prose / page_prose_chars,
        grandparent.prose / page_prose_chars,
        parent.has_title,
        grandparent.has_title,
    )


class _BlockParser:
    """Tracks a page's open elements and accumulates the text between block boundaries."""

    def __init__(self):
        root = Element("", None)
        root.box = root
        self.blocks: list[Block] = []
        self._stack = [root]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._longest: tuple[int, Element] = 0, root
        self._chars = self._linked_chars = 0
        self._after_break = False
        self._level = self._last_level = self._lowest_level = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._stack[-1].box.tag == "p" and not any(
                map(self._open.get, INVISIBLE_TAGS)
            ):
                self._close("p")
            while self._stack[-1].box.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1].box.tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a" and self._stack[-1].tag == "a":
            self._close("a")
        if tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._enter(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open[tag] and (
            tag in BLOCK_TAGS or tag in INVISIBLE_TAGS or self._is_open_inline(tag)
        ):
            self._close(tag)

    def text(self, raw: str) -> None:
        element = self._stack[-1]
        if element.unseen or not raw:
            return
        decoded = unescape(raw)
        self._pieces.append(decoded)
        if n_chars := len(decoded.strip()):
            self._after_break = False
            self._chars += n_chars
            self._linked_chars += (
                n_chars if self._open["a"] or self._open["button"] else 0
            )
            if n_chars > self._longest[0]:
                self._longest = n_chars, element

    def finish(self) -> list[Block]:
        self._end_block()
        while len(self._stack) > 1:
            self._close(self._stack[-1].tag)
        return self.blocks

    def _enter(self, tag: str, raw_attributes: str) -> None:
        parent = self._stack[-1]
        element_bits = PATH_BIT.get(tag, 0)
        hidden = False
        if raw_attributes and tag not in ("html", "body", "a"):
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            for word in _NAME_WORD_PATTERN.findall(_LAYOUT_NAME_PATTERN.sub("", names)):
                element_bits |= _HINT_BIT.get(word.lower(), 0)
            hidden = "hidden" in attributes or "display:none" in attributes.get(
                "style", ""
            ).replace(" ", "")
        invisible = parent.unseen or hidden or tag in INVISIBLE_TAGS
        article_depth = parent.articles + (tag == "article")
        element = Element(
            tag,
            parent,
            parent.path | element_bits,
            element_bits or parent.nearest,
            invisible,
            article_depth,
        )
        element.box = element if tag in BLOCK_TAGS else parent.box
        self._level += tag in BLOCK_TAGS
        self._stack.append(element)
        self._open[tag] += 1

    def _is_open_inline(self, tag: str) -> bool:
        """Return whether `tag` is open within the current block.

        An inline end tag such as `</b>` must not close blocks opened after its start tag.
        """
        for element in reversed(self._stack[-64:]):
            if element.tag == tag or element.box is element:
                return element.tag == tag
        return False

    def _close(self, tag: str) -> None:
        while True:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            self._level -= element.box is element
            self._lowest_level = min(self._lowest_level, self._level)
            element.parent.prose += element.prose
            element.parent.has_title |= element.has_title
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._stack[-1].unseen:
            return
        if self._chars:
            text = " ".join("".join(self._pieces).split())
            element = self._longest[1]
            levels_up = self._last_level - self._lowest_level
            levels_down = self._level - self._lowest_level
            self.blocks.append(
                Block(
                    text,
                    element,
                    self._linked_chars / self._chars,
                    levels_up,
                    levels_down,
                )
            )
            self._stack[-1].box.prose += round(
                len(text) * (1 - self._linked_chars / self._chars)
            )
            self._stack[-1].box.has_title |= element.box.tag == "h1"
            self._last_level = self._lowest_level = self._level
        self._pieces, self._longest = [], (0, self._stack[0])
        self._chars = self._linked_chars = 0
