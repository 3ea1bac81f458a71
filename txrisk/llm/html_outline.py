"""Parse a web page into text blocks and hashes of the element subtrees that contain them.

The parser makes a single pass over the tags, tolerates missing and unmatched end tags, and runs in
linear time regardless of nesting depth.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_digest

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Python refuses to parse integers with thousands of digits; eight digits already exceed any code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_TAGS_WITHOUT_SUBTREE = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: siblings
    for siblings in ({"dd", "dt"}, {"td", "th"}, _HEADINGS)
    for tag in siblings
}

# Tags, roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    share sidebar social sponsor sponsored subscribe""".split()
)

# Classes such as "has-sidebar" or "tag-cookies" describe the content, not the element.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")


@dataclass(slots=True)
class Block:
    """A paragraph, heading, list item, table cell or run of bare text."""

    text: str
    in_article: bool
    mostly_links: bool


@dataclass(slots=True)
class Outline:
    """A page's blocks in document order. Subtrees and boilerplate (`chrome`) are ranges of block indices."""

    blocks: list[Block] = field(default_factory=list)
    subtrees: dict[range, int] = field(default_factory=dict)
    chrome: list[range] = field(default_factory=list)

    def outside(self, ranges: list[range]) -> list[Block]:
        """Return the blocks that are not covered by any of the ranges."""
        uncovered, cursor = [], 0
        for span in sorted(ranges, key=lambda span: span.start):
            uncovered += self.blocks[cursor : span.start]
            cursor = max(cursor, span.stop)
        return uncovered + self.blocks[cursor:]


def parse_outline(page: str) -> Outline:
    """Parse a page into an outline. A subtree's hash covers its path, tags and text, but not its attributes."""
    parser = _Parser()
    parts = _MARKUP_PATTERN.split(page)
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(parts[-1])
    return parser.finish()


@dataclass(slots=True)
class _Element:
    tag: str
    path: bytes
    first_block: int
    in_article: bool
    is_chrome: bool
    children: list[bytes]
    holds_title: bool = False
    holds_article: bool = False


class _Parser:
    def __init__(self):
        self._outline = Outline()
        self._stack = [_Element("", b"", 0, False, False, [])]
        self._open = Counter()
        self._texts: list[str] = []
        self._in_link, self._link_length = False, 0

    def add_text(self, text: str) -> None:
        self._texts.append(html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
        if self._in_link:
            self._link_length += len(self._texts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._texts.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _TAGS_WITHOUT_SUBTREE:
            self._in_link |= tag == "a"
            is_boilerplate, is_main = _classify_element(
                tag, attributes, self._stack[-1].in_article
            )
            if tag in _BLOCK_TAGS or is_boilerplate:
                self._push(tag, is_boilerplate, is_main)
            elif self._open[tag]:
                self._push(tag, False, False)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> Outline:
        while len(self._stack) > 1:
            self._pop()
        self._end_block()
        return self._outline

    def _push(self, tag: str, is_boilerplate: bool, is_main: bool) -> None:
        self._end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while tag in _BLOCK_TAGS and (
            self._stack[-1].tag == "p" or self._stack[-1].tag in tags_to_close
        ):
            self._pop()
        parent = self._stack[-1]
        in_article = parent.in_article or is_main or tag == "article"
        path = xxh3_64_digest(parent.path + tag.encode())
        first_block = len(self._outline.blocks)
        has_article = is_main or (tag == "h1" and in_article)
        self._stack.append(
            _Element(
                tag,
                path,
                first_block,
                in_article,
                is_boilerplate,
                [],
                tag == "h1",
                has_article,
            )
        )
        self._open[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        element = self._stack.pop()
        parent = self._stack[-1]
        self._open[element.tag] -= 1
        # A form or a layout class may wrap the whole page, which must not mark the article as boilerplate.
        is_wrapper = element.holds_article or (
            element.tag == "form" and element.holds_title
        )
        if element.is_chrome and (element.tag in _BOILERPLATE_TAGS or not is_wrapper):
            self._outline.chrome.append(
                range(element.first_block, len(self._outline.blocks))
            )
        else:
            parent.holds_title |= element.holds_title
            parent.holds_article |= element.holds_article
        if element.children:
            self._add_subtree(
                element.first_block, b"".join([element.path, *element.children])
            )
        return element.tag

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            parent = self._stack[-1]
            self._outline.blocks.append(
                Block(text, parent.in_article, 3 * self._link_length > 2 * len(text))
            )
            self._add_subtree(
                len(self._outline.blocks) - 1, parent.path + text.encode()
            )
        self._texts, self._link_length = [], 0

    def _add_subtree(self, first_block: int, content: bytes) -> None:
        digest = xxh3_64_digest(content)
        self._stack[-1].children.append(digest)
        block_range = range(first_block, len(self._outline.blocks))
        self._outline.subtrees.setdefault(
            block_range, int.from_bytes(digest, signed=True)
        )


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Return `(is_boilerplate, is_main)` for an element, based on its tag and attributes."""
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or tag == "form"
        or (tag == "header" and not in_article)
    )
    if not attributes or tag not in _BLOCK_TAGS:
        return is_boilerplate, tag == "main"
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore a heading's id, which usually just repeats the heading text.
    class_and_id = (
        attrs.get("class", "") + " " + ("" if tag in _HEADINGS else attrs.get("id", ""))
    )
    tokens = set(re.findall("[a-z]+", _DESCRIPTIVE_CLASS_PATTERN.sub("", class_and_id)))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_keyword = bool(tokens & _BOILERPLATE_KEYWORDS) or (
        "header" in tokens and not in_article
    )
    is_main = (
        tag == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    )
    return (
        is_boilerplate
        or is_hidden
        or has_keyword
        or attrs.get("role") in _BOILERPLATE_ROLES,
        is_main,
    )
