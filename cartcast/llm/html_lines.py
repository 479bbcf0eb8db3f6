"""Extract text lines from HTML, along with the markup context of each line.

A line is the text of one block element, or text terminated by ``<br>``. Parsing is lenient and
single-pass: unclosed elements are closed with their parent, and unmatched end tags are ignored.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

# Bit flags describing the elements that enclose a line. CHROME marks boilerplate.
CHROME = 1
MAIN = 2
ARTICLE = 4
PARAGRAPH = 8
HEADLINE = 16
LINK = 32

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
# HTML element categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_CONTEXT_FLAGS_BY_TAG = dict.fromkeys(_PARAGRAPH_TAGS, PARAGRAPH) | {
    "h1": PARAGRAPH | HEADLINE,
    "a": LINK,
}
_BOILERPLATE_BLOCK_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | set(
    "audio button canvas select svg template video".split()
)
_CONTAINER_TAGS = set(
    """address article body caption center details div dl fieldset figure header hr main ol section
    summary table tr ul""".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _BOILERPLATE_BLOCK_TAGS | _CONTAINER_TAGS
# Layout containers. Those nested beyond the depth limit count as part of the enclosing container.
_BOXES, _BOX_DEPTH = {"div", "td"}, 32
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li td th tr".split())
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
# Class names such as 'has-sidebar' describe the page, not the element.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


class Line(NamedTuple):
    """A line's text, context flags and layout container start tag hashes (outermost first)."""

    text: str
    context: int
    boxes: Sequence[int]


class _Element(NamedTuple):
    tag: str
    context: int
    boxes: tuple[int, ...]


def extract_text_lines(page: str) -> list[Line]:
    """Return the non-blank lines, with HTML entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parts = _MARKUP_PATTERN.split(page)
    parser.add_text(parts[0])
    for i in range(1, len(parts), 5):
        _, is_end_tag, tag, attributes, text = parts[i : i + 5]
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._elements = [_Element("", 0, ())]
        self._open = Counter()
        self._pieces: list[Line] = []

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.end_line()
        elif tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._elements[-1].tag == tag:
            self.close(tag)
        is_self_closing = tag in _VOID_TAGS or (
            tag in _BOILERPLATE_TAGS and attributes.endswith("/")
        )
        if not is_self_closing:
            _, context, container_hashes = self._elements[-1]
            if tag in _BOXES and len(container_hashes) < _BOX_DEPTH:
                container_hashes += (zlib.crc32(f"{tag}{attributes}".encode()),)
            self._elements.append(
                _Element(
                    tag,
                    _get_element_context(tag, attributes, context),
                    container_hashes,
                )
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open.get(tag):
            closed_tag = self._elements.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, text: str) -> None:
        if "&" in text:
            # Python rejects very long integer strings; eight digits already exceed the Unicode range.
            text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        self._pieces.append(Line(text, *self._elements[-1][1:]))

    def end_line(self) -> None:
        if not self._pieces:
            return
        pieces, self._pieces = self._pieces, []
        context = ~0
        for piece in pieces:
            if piece.text.strip():
                context &= piece.context
        # Remove inline boilerplate, such as a button or an ad inside a paragraph.
        content = (
            piece.text for piece in pieces if not piece.context & ~context & CHROME
        )
        if text := " ".join("".join(content).split()):
            self.lines.append(Line(text, context, pieces[0].boxes))


def _get_element_context(tag: str, attributes: str, parent_context: int) -> int:
    if tag in ("html", "body"):
        return parent_context
    attr_map = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if tag == "main" or attr_map.get("role") == "main":
        return parent_context & ~CHROME | MAIN
    # Treat a nested article as a comment, and a header outside an article as the site header.
    is_comment_or_site_header = tag == (
        "article" if parent_context & ARTICLE else "header"
    )
    if (
        tag in _BOILERPLATE_TAGS
        or is_comment_or_site_header
        or (attr_map and _has_boilerplate_attributes(attr_map))
    ):
        return parent_context | CHROME
    if tag == "article" or attr_map.get("itemprop") == "articlebody":
        return parent_context | ARTICLE
    return parent_context | _CONTEXT_FLAGS_BY_TAG.get(tag, 0)


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    return any(
        not name.startswith(_MODIFIER_PREFIXES)
        and _BOILERPLATE_KEYWORDS.intersection(re.split("[^a-z]", name))
        for key in attributes.keys() & {"class", "id", "role"}
        for name in attributes[key].split()
    )
