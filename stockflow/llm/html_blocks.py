"""Split an HTML page into blocks of visible text, recording each block's position in the DOM.

Tolerates unclosed and improperly nested tags. Runs in time linear in the page length.
"""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Tags grouped by how they affect text extraction.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em embed font i img input ins kbd label mark math mfrac "
    "mi mn mo mrow msqrt msub msubsup msup mtext nobr output picture q rb rp rt ruby s samp small source span "
    "strike strong sub sup time tt u var wbr".split()
)
# These are also inline, but their content is excluded from the page text.
EMBEDDED_TAGS = set("audio button canvas object select svg video".split())
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
)
TABLE_PART_TAGS = set("td tfoot th thead tr".split())
# Maps an opening tag to the unclosed tags that it implicitly closes.
IMPLICITLY_CLOSED_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and keywords in a class, id or role, that identify boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar sponsor sponsored subscribe widget".split()
)
# A class with one of these words describes the layout or the topic, as in "has-sidebar" or "tag-cookies".
LAYOUT_KEYWORDS = set("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
         | (script|style|title|textarea|noscript|template|iframe)(?=[\s>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*+>|\Z))
         | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
         | [!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post)[-_]*header", re.IGNORECASE)
# Sentinel ``marked_by`` value for definite boilerplate: a tag that, unlike a form, is never just a page wrapper.
_CERTAIN = -1
# Python refuses to parse integers with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Block(NamedTuple):
    """Text between two block boundaries.

    ``container`` is the nearest non-prose ancestor. It and ``article`` are element ids assigned in document
    order, or 0 for none. ``depth`` is the container nesting depth, ``path`` is a hash of the enclosing containers'
    tags and classes, and ``shared`` is the number of those containers that also enclose the previous block.
    """

    text: str
    tag: str
    container: int
    article: int
    depth: int
    shared: int
    path: int
    furniture: bool
    links: bool


class _Element(NamedTuple):
    tag: str = "body"
    container: int = 0
    article: int = 0
    depth: int = 0
    path: int = 0
    marked_by: int = 0
    headings_only: bool = False


def extract_text_blocks(page: str) -> list[Block]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            parser.add(page[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add(page[position:])
    parser.end_block()
    parser.unwrap()
    return parser.blocks


class _BlockParser:
    """Tracks open elements and accumulates the text of the current block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack = [_Element()]
        self.open_tags = Counter()
        self.elements = 0
        self.parts: list[str] = []
        self.shared = 0
        self.marked: dict[int, list[int]] = {}
        self.in_link, self.link_length = False, 0
        self.muted_by, self.muted_tags = None, Counter()

    def add(self, raw: str) -> None:
        if not self.muted_by:
            self.parts.append(
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self.link_length += self.in_link * len(self.parts[-1].strip())

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            element = self.stack[-1]
            is_byline = element.headings_only and not re.fullmatch(r"h\d", element.tag)
            if element.marked_by > 0 and not is_byline:
                self.marked.setdefault(element.marked_by, []).append(len(self.blocks))
            is_boilerplate = bool(element.marked_by) or is_byline
            is_link_dense = 2 * self.link_length > len(text)
            location = (
                element.container,
                element.article,
                element.depth,
                self.shared,
                element.path,
            )
            self.blocks.append(
                Block(text, element.tag, *location, is_boilerplate, is_link_dense)
            )
            self.shared = element.depth
        self.parts, self.link_length, self.muted_by = [], 0, None

    def unwrap(self) -> None:
        """If all blocks are boilerplate or links, unflag the page wrapper: the element with an h1 and most of the text."""
        if all(block.furniture or block.links for block in self.blocks):
            total_length = sum(len(block.text) for block in self.blocks)
            for block_indices in self.marked.values():
                blocks = [self.blocks[index] for index in block_indices]
                if (
                    any(block.tag == "h1" for block in blocks)
                    and 2 * sum(len(block.text) for block in blocks) > total_length
                ):
                    for index in block_indices:
                        self.blocks[index] = self.blocks[index]._replace(
                            furniture=False
                        )

    def open(self, tag: str, attributes: str) -> None:
        is_self_closing = (
            tag in VOID or attributes == "/" or attributes.endswith(("'/", '"/', " /"))
        )
        if tag in INLINE_TAGS or tag in EMBEDDED_TAGS or self.muted_by in EMBEDDED_TAGS:
            if not is_self_closing:
                self._open_within_block(tag, attributes)
            return
        self.end_block()
        if is_self_closing or tag in ("html", "head", "body"):
            return
        while self.stack[-1].tag in ("p", *IMPLICITLY_CLOSED_TAGS.get(tag, "").split()):
            self._leave()
        self.elements += 1
        _, container, article, depth, path, marked_by, headings_only = self.stack[-1]
        if tag not in PROSE_TAGS:
            classes = [
                value
                for name, value in _ATTRIBUTE.findall(attributes)
                if name == "class"
            ]
            container = self.elements
            depth = depth + 1
            path = zlib.crc32(f"{tag}{classes}".encode(), path)
        markers = _find_boilerplate_markers(attributes)
        if article and tag in TABLE_PART_TAGS:
            markers -= {"header", "footer"}
        # An article header mixes the title with bylines and buttons, so only its headings count as content.
        if (
            article
            and (tag == "header" or "header" in markers)
            or _ARTICLE_HEADER.search(attributes)
        ):
            headings_only = True
        elif tag == "main":
            marked_by = 0
        elif tag in BOILERPLATE_TAGS and tag != "form":
            marked_by = _CERTAIN
        elif marked_by != _CERTAIN and (tag == "form" or markers):
            marked_by = self.elements
        if tag in ("article", "main"):
            article = self.elements
        self.stack.append(
            _Element(tag, container, article, depth, path, marked_by, headings_only)
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if self.muted_by and self.muted_tags[tag]:
            self.muted_tags[tag] -= 1
            if not self.muted_tags[self.muted_by]:
                self.muted_by = None
            return
        if tag in INLINE_TAGS or tag in EMBEDDED_TAGS:
            self.in_link &= tag != "a"
            return
        self.end_block()
        if self.open_tags[tag]:
            remaining_open = self.open_tags[tag] - 1
            while self.open_tags[tag] > remaining_open:
                self._leave()

    def _open_within_block(self, tag: str, attributes: str) -> None:
        """Open an inline tag. Embedded or boilerplate elements suppress text until they or an enclosing block close."""
        if self.muted_by:
            self.muted_tags[tag] += 1
        elif tag in EMBEDDED_TAGS or _find_boilerplate_markers(attributes):
            self.muted_by, self.muted_tags = tag, Counter([tag])
        else:
            self.in_link |= tag == "a"

    def _leave(self) -> None:
        self.open_tags[self.stack.pop().tag] -= 1
        self.shared = min(self.shared, self.stack[-1].depth)


def _find_boilerplate_markers(attributes: str) -> set[str]:
    """Return the keywords in an element's attributes that mark it as hidden or boilerplate."""
    markers = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            return {"hidden"}
        if name in ("class", "id", "role"):
            for token in value.split():
                words = {
                    word.lower()
                    for word in re.findall(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*", token)
                }
                if not words & LAYOUT_KEYWORDS:
                    markers |= words & BOILERPLATE_KEYWORDS
    return markers
