"""Parse an HTML page into text blocks delimited by block-level tags."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

Attributes = list[tuple[str, str | None]]

# HTML element categories.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio canvas iframe noembed noframes noscript script style svg template title video".split()
)
_PHRASING_TAGS = _INLINE_TAGS | _SKIPPED_TAGS | {"br"}
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_NAME_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop"))
_NAME_WORD = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MAX_OTHER_NAMES = 64


class Element:
    """A block-level element; ``size`` is the number of text characters it contains.

    ``names`` holds its tag, formatted as ``<tag>``, and the tokens from its class, id, role and
    itemprop attributes. ``path`` also includes the names of all its ancestors.
    """

    __slots__ = ("depth", "names", "parent", "path", "size", "tag")

    def __init__(self, tag: str, names: frozenset[str], parent: "Element | None"):
        self.tag, self.names, self.path, self.parent = tag, names, names, parent or self
        self.depth = parent.depth + 1 if parent else 0
        self.size = 0
        self.trace_path()

    def trace_path(self) -> None:
        """Recompute ``path``, reusing the parent's set if this element adds no new names."""
        parent_path = self.parent.path
        self.path = (
            parent_path if self.names <= parent_path else parent_path | self.names
        )

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first, excluding the root."""
        element = self
        while element.depth:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A text block with its link character count (``linked``) and enclosing element.

    ``fork`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    linked: int
    element: Element
    fork: int


def parse_blocks(
    html: str, known_names: frozenset[str], block_names: frozenset[str] = frozenset()
) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments, the title, media fallback content and hidden inline elements are
    skipped. An inline element with a name in ``block_names`` becomes its own block, unless it
    appears in running text. Paths always retain ``known_names`` but only accept other names up to
    a size limit, so deep nesting does not increase the cost per element.
    """
    parser = _BlockParser(known_names, block_names)
    parser.feed(html)
    parser.close()
    return parser.blocks


def remove_names(
    blocks: list[Block], elements: Iterable[Element], names: frozenset[str]
) -> None:
    """Remove ``names`` from ``elements`` and recompute paths; other elements keep their names."""
    matching_elements = [element for element in elements if element.names & names]
    for element in matching_elements:
        element.names -= names
    visited = set()
    for block in blocks if matching_elements else ():
        pending = list(
            takewhile(lambda element: element not in visited, block.element.lineage())
        )
        for element in reversed(pending):
            element.trace_path()
        visited.update(pending)


def _extract_names(attrs: Attributes) -> set[str]:
    """Extract lowercase name tokens from attributes, adding ``hidden`` for hidden elements."""
    names = set()
    for attribute, value in attrs:
        if attribute in _NAME_ATTRIBUTES:
            names.update(
                word.lower() for word in _NAME_WORD.findall(value or "") if word
            )
    return names | {"hidden"} if _is_hidden(attrs) else names


def _is_hidden(attrs: Attributes) -> bool:
    return any(
        attribute == "hidden"
        or attribute == "style"
        and _HIDDEN_STYLE.search(value or "")
        for attribute, value in attrs
    )


def _is_link(attrs: Attributes) -> bool:
    """Return whether an ``a`` element is a hyperlink rather than just a named anchor."""
    attr_map = dict(attrs)
    return "href" in attr_map or not ("name" in attr_map or "id" in attr_map)


class _BlockParser(HTMLParser):
    """Collect text blocks. Unclosed links and hidden inline elements end with their parent."""

    def __init__(self, known_names: frozenset[str], block_names: frozenset[str]):
        super().__init__()
        self.blocks = []
        self._known = known_names
        self._apart = block_names
        self._pieces = []
        self._top = Element("", frozenset(), None)
        self._open = Counter()
        self._unseen = None
        self._unseen_depth = 0
        self._hidden_in = None
        self._link_in = None
        self._linked = 0
        self._fork = 0

    def handle_starttag(self, tag, attrs):
        if self._hidden_in and tag not in _PHRASING_TAGS and self._is_ended_by(tag):
            self._end_unseen()
        if self._unseen or tag in _SKIPPED_TAGS:
            self._unseen = self._unseen or tag
            self._unseen_depth += tag == self._unseen
        elif tag == "br":
            self._pieces.append(" ")
        elif tag not in _INLINE_TAGS:
            self._end_block()
            while self._is_ended_by(tag):
                self._leave()
            if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
                self._enter(tag, attrs)
        elif tag not in _VOID_TAGS:
            self._start_inline(tag, attrs)

    def handle_endtag(self, tag):
        if self._hidden_in and self._open[tag] and tag != self._unseen:
            self._end_unseen()
        if self._unseen:
            self._unseen_depth -= tag == self._unseen
            if not self._unseen_depth:
                self._end_unseen()
        elif tag not in _PHRASING_TAGS or self._open[tag]:
            self._end_block()
            while self._open[tag] and self._leave() != tag:
                pass
        elif tag == "a":
            self._link_in = None
        elif tag == "br":
            self._pieces.append(" ")

    def handle_data(self, data):
        if not self._unseen and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            self._linked += len(data) if self._link_in else 0

    def close(self):
        super().close()
        self._end_block()
        while self._top.depth:
            self._leave()

    def _is_ended_by(self, tag: str) -> bool:
        return self._top.tag == "p" or self._top.tag in _IMPLIED_END_TAGS.get(tag, ())

    def _start_inline(self, tag: str, attrs: Attributes) -> None:
        if _is_hidden(attrs):
            self._unseen, self._unseen_depth, self._hidden_in = tag, 1, self._top
            return
        in_text = self._pieces or self._top.tag in _TEXT_BLOCK_TAGS
        if self._open[tag] or not in_text and _extract_names(attrs) & self._apart:
            self._end_block()
            self._enter(tag, attrs)
        if tag == "a":
            self._link_in = self._top if _is_link(attrs) else None

    def _end_unseen(self) -> None:
        self._unseen, self._unseen_depth, self._hidden_in = None, 0, None

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._linked, len(text)), self._top, self._fork)
            )
            self._top.size += len(text)
            self._fork = self._top.depth
        self._pieces, self._linked = [], 0

    def _enter(self, tag: str, attrs: Attributes) -> None:
        names = frozenset((f"<{tag}>", *_extract_names(attrs)))
        if len(self._top.path) + len(names) > _MAX_OTHER_NAMES:
            names &= self._known
        self._top = Element(tag, names, self._top)
        self._open[tag] += 1

    def _leave(self) -> str:
        closed_element, self._top = self._top, self._top.parent
        self._top.size += closed_element.size
        self._open[closed_element.tag] -= 1
        self._fork = min(self._fork, self._top.depth)
        if closed_element is self._link_in:
            self._link_in = None
        return closed_element.tag
