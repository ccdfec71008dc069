"""Split an HTML page into text blocks, dropping those that its markup identifies as boilerplate.

Parsing runs in linear time and tolerates unclosed, unmatched and truncated tags.
"""

import html
import re
import zlib
from collections import defaultdict
from itertools import batched, takewhile
from typing import NamedTuple

# Inline tags do not end a block, void tags have no content, and sibling tags close an open sibling.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr button input label select svg".split()
)
VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
SIBLING_TAGS = {
    "li": ("li",),
    "tr": ("td", "th", "tr"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
SIBLING_TAGS |= {"dt": ("dt", "dd"), "dd": ("dt", "dd")}
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Tags, ARIA roles and class or ID keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# After a modifier, the rest of a name describes the element's context or topic, e.g. has-sidebar.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

# If fewer characters are extracted, the article may be in a wrapper misclassified as boilerplate.
MIN_ARTICLE_CHARS = 200

_PAGE, _MAIN, _ARTICLE = range(3)
_WRAPPER_DEPTH = 32
_NON_WRAPPER_TAGS = BOILERPLATE_TAGS - {"form"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_][0-9]+")
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A block of text, such as a paragraph or heading.

    `slot` is a hash of its DOM path (tags and classes), and `heading` is its heading level or 0.
    `depth` counts its block-level ancestors, and `joint` those shared with the previous block.
    """

    text: str
    slot: int
    heading: int
    depth: int
    joint: int


class _Element(NamedTuple):
    tag: str = ""
    slot: int = 0
    depth: int = 0
    zone: int = _PAGE
    hidden_by: str = ""
    in_link: bool = False
    block_tag: str = ""


def extract_blocks(
    page: str, element_cache: dict | None = None
) -> tuple[list[Block], bool]:
    """Return a page's candidate content blocks and whether they are marked up as an article.

    An article element is used if it contains at least a fifth of the non-boilerplate text.
    Otherwise, fall back to a main element that meets the same threshold, then to the whole page,
    dropping blocks that are mostly links. Share `element_cache` across pages to parse each tag of
    a common template only once.
    """
    parser = _PageParser({} if element_cache is None else element_cache)
    blocks, is_article = parser.read(page)
    if parser.wrappers and _total_text_length(blocks) < MIN_ARTICLE_CHARS:
        retry_result = _PageParser({}, trusted=parser.wrappers).read(page)
        if _total_text_length(retry_result[0]) >= MIN_ARTICLE_CHARS:
            return retry_result
    return blocks, is_article


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


class _PageParser:
    """Parser for one page. Elements whose `slot` is in `trusted` skip the boilerplate check.

    After parsing, `wrappers` holds the slots on the path to the last hidden h1 or, if there is
    none, to the first hidden article.
    """

    def __init__(
        self,
        element_cache: dict[tuple, _Element],
        trusted: frozenset[int] = frozenset(),
    ):
        self._elements = element_cache
        self._trusted = trusted
        self.wrappers: frozenset[int] = frozenset()
        self._blocks: list[tuple[Block, int, bool]] = []
        self._stack = [_Element()]
        self._open = defaultdict(int)
        self._pieces: list[str] = []
        self._linked = self._joint = 0
        self._after_break = False

    def read(self, page: str) -> tuple[list[Block], bool]:
        """Parse the page using this parser's trusted slots. See `extract_blocks` for the result."""
        parts = iter(_MARKUP_PATTERN.split(page))
        self.text(next(parts))
        for _, closing_slash, tag, raw_attrs, text in batched(
            parts, _MARKUP_PATTERN.groups + 1
        ):
            if tag:
                tag = tag.lower()
                if tag == "br":
                    self.line_break()
                elif closing_slash:
                    self.close(tag)
                else:
                    self.open(tag, raw_attrs)
            if text:
                self.text(text)
        self.end_block()

        prose_blocks = self._prose(_PAGE)
        article_blocks = [block for block, zone, _ in self._blocks if zone == _ARTICLE]
        if article_blocks and 5 * _total_text_length(
            article_blocks
        ) >= _total_text_length(prose_blocks):
            return article_blocks, True
        main_blocks = self._prose(_MAIN)
        return (
            main_blocks
            if 5 * _total_text_length(main_blocks) >= _total_text_length(prose_blocks)
            else prose_blocks
        ), False

    def _prose(self, min_zone: int) -> list[Block]:
        blocks, shared_depth = [], 0
        for block, zone, is_link_heavy in self._blocks:
            shared_depth = min(shared_depth, block.joint)
            if zone >= min_zone and not is_link_heavy:
                blocks.append(
                    block
                    if shared_depth == block.joint
                    else block._replace(joint=shared_depth)
                )
                shared_depth = block.depth
        return blocks

    def text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if not element.hidden_by:
            if "&" in raw_text:
                raw_text = html.unescape(
                    _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw_text)
                )
            self._pieces.append(raw_text)
            self._linked += element.in_link and len(raw_text.strip())
            self._after_break &= raw_text.isspace()

    def line_break(self) -> None:
        """Treat a single <br> as whitespace and two in a row as the end of a block."""
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True

    def end_block(self) -> None:
        if self._pieces:
            text = "".join(self._pieces).strip()
            # Space is the only printable whitespace character, so isprintable() catches the rest.
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            if text:
                element = self._stack[-1]
                heading_level = HEADING_LEVELS.get(element.block_tag, 0)
                block = Block(
                    text, element.slot, heading_level, element.depth, self._joint
                )
                is_link_heavy = 3 * self._linked > 2 * len(text) and heading_level != 1
                self._blocks.append((block, element.zone, is_link_heavy))
                self._joint = element.depth
            self._pieces, self._linked = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
            while (unclosed_tag := self._stack[-1].block_tag) in (
                "p",
                *SIBLING_TAGS.get(tag, ()),
            ):
                self.close(unclosed_tag)
        if tag not in VOID_TAGS and not (tag == "svg" and raw_attrs.endswith("/")):
            cache_key = (self._stack[-1], tag, raw_attrs)
            if (element := self._elements.get(cache_key)) is None:
                element = self._elements[cache_key] = _child(*cache_key, self._trusted)
            self._stack.append(element)
            self._open[tag] += 1
            if element.hidden_by and (
                tag == "h1" or (tag == "article" and not self.wrappers)
            ):
                ancestors = self._stack[:_WRAPPER_DEPTH]
                self.wrappers = frozenset(
                    e.slot for e in ancestors if e.tag not in _NON_WRAPPER_TAGS
                )

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        while self._open[tag] and (
            tag not in INLINE_TAGS or self._stack[-1].tag in INLINE_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                self._joint = min(self._joint, self._stack[-1].depth)
                break


def _child(
    parent: _Element, tag: str, raw_attrs: str, trusted: frozenset[int]
) -> _Element:
    _, path_hash, depth, zone, hidden_by, in_link, block_tag = parent
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    if is_block := tag not in INLINE_TAGS:
        class_name = _NUMERIC_SUFFIX_PATTERN.sub(
            "", attrs.get("class", "").partition(" ")[0]
        )
        path_hash = zlib.crc32(f"/{tag}.{class_name}".encode(), path_hash) >> 1
        depth = depth + 1
        block_tag = tag
    role = attrs.get("role", "").lower()
    # Some sites wrap the whole page in a form, or in a layout container named after its sidebar.
    if tag == "main" or role == "main":
        zone, hidden_by = max(zone, _MAIN), ""
    elif (
        tag == "article" or role == "article" or attrs.get("itemprop") == "articleBody"
    ):
        zone = _ARTICLE
        hidden_by = "" if hidden_by == "form" else hidden_by
    if hidden_by in ("", "form") and not (is_block and path_hash in trusted):
        hidden_by = tag if _is_boilerplate(tag, role, attrs, zone) else hidden_by
    return _Element(
        tag, path_hash, depth, zone, hidden_by, in_link or "href" in attrs, block_tag
    )


def _is_boilerplate(tag: str, role: str, attrs: dict[str, str], zone: int) -> bool:
    if tag in BOILERPLATE_TAGS or (tag == "header" and zone == _PAGE):
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    if (
        role in BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
    ):
        return True
    if "display:none" in attrs.get("style", "").replace(" ", "").lower():
        return True
    # Ignore heading IDs because they are generated from the heading text.
    element_id = "" if tag in HEADING_LEVELS else attrs.get("id", "")
    words = {
        word
        for name in (*attrs.get("class", "").split(), element_id)
        for word in takewhile(
            _is_structural_word, map(str.lower, _NAME_WORD_PATTERN.findall(name))
        )
    }
    return bool(words & BOILERPLATE_WORDS) or ("header" in words and zone == _PAGE)


def _is_structural_word(word: str) -> bool:
    return word not in MODIFIER_WORDS
