"""Generate training examples for the block classifier from unlabelled pages.

Many pages identify the article in their markup, which provides weak labels. Because a crawl may
contain few distinct layouts, its paragraphs are also inserted into synthetic ones. Masking the
indicator names in some examples trains the network to find articles from text and structure alone.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from panelspark.llm.html_blocks import Block, parse_blocks, remove_names

# Tags and class, id and role tokens that commonly identify page sections.
_ARTICLE_MARKERS = (
    "<article> <main> article body content entry main post prose story text".split()
)
_BOILERPLATE_MARKERS = {
    "menu": "<nav> <menu> breadcrumb breadcrumbs links menu nav navbar navigation pagination"
    " share social tags toolbar",
    "header": "<header> banner header logo masthead topbar",
    "footer": "<footer> contentinfo copyright foot footer legal",
    "sidebar": "<aside> complementary popular recommended related side sidebar teaser widget",
    "notice": "<dialog> alert consent cookie cookies disclaimer gdpr hidden modal notice popup",
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored",
    "form": "<form> <button> <label> <select> <textarea> form login newsletter search signup"
    " subscribe",
    "comments": "comment comments discussion replies reply respond responses",
}
ARTICLE_NAMES = frozenset(_ARTICLE_MARKERS)
# Labels some synthetic sections as boilerplate; never exposed to the network as a feature.
_UNMARKED = "unmarkedpart"
BOILERPLATE_NAMES = frozenset(
    [*" ".join(_BOILERPLATE_MARKERS.values()).split(), _UNMARKED]
)
INDICATOR_NAMES = ARTICLE_NAMES | BOILERPLATE_NAMES
_HEADER_NAMES = frozenset(["<header>", "header"])
_PAGE_TOP_NAMES = frozenset(_BOILERPLATE_MARKERS["header"].split())
INDICATOR_GROUPS = (
    ARTICLE_NAMES,
    BOILERPLATE_NAMES - _HEADER_NAMES - {_UNMARKED},
    _HEADER_NAMES,
)
_PARAGRAPH_CHARS = 2000


def page_blocks(
    html: str, known_names: frozenset[str] = INDICATOR_NAMES
) -> list[Block]:
    """Parse a page into blocks and strip misleading indicator names from layout wrappers.

    An element that wraps every section of the page, such as a page-wide form, is not boilerplate.
    """
    blocks = parse_blocks(html, known_names, BOILERPLATE_NAMES)
    if len({block.element.path for block in blocks}) > 2:
        n_chars = sum(len(block.text) for block in blocks)
        wrappers = (
            element
            for element in blocks[0].element.lineage()
            if element.size == n_chars
        )
        remove_names(blocks, wrappers, BOILERPLATE_NAMES)
        _strip_headline_wrapper_names(blocks)
    return blocks


def _strip_headline_wrapper_names(blocks: list[Block]) -> None:
    """Strip indicator names from the headline's wrappers, such as ``content-sidebar-wrap``.

    These names would otherwise mislabel the article or the sections next to it.
    """
    matched = [block for block in blocks if block.element.path & ARTICLE_NAMES]
    headlines = [
        block for block in matched if block.element.tag == "h1" and not block.linked
    ]
    if not headlines:
        return
    headline = max(
        headlines, key=lambda block: (marked_as_article(block), len(block.text))
    )
    n_chars = sum(
        len(block.text) - block.linked for block in matched if marked_as_article(block)
    )
    ancestors = list(headline.element.parent.lineage())
    if n_chars < len(headline.text):
        wrappers = (
            element for element in ancestors if element.size > len(headline.text)
        )
        remove_names(blocks, wrappers, BOILERPLATE_NAMES - _PAGE_TOP_NAMES)
    articles = [element for element in ancestors if element.tag == "article"]
    if (
        articles
        and marked_as_article(headline)
        and articles[-1].size > len(headline.text)
    ):
        remove_names(blocks, articles[-1].parent.lineage(), ARTICLE_NAMES)


def marked_as_article(block: Block) -> bool:
    """Return whether the markup labels a block as article text.

    Header markers are ignored for ``<h1>`` blocks, since a headline may be in the article's header.
    """
    path = block.element.path
    if "<h1>" in path:
        path = path - _HEADER_NAMES
    return bool(path & ARTICLE_NAMES) and not path & BOILERPLATE_NAMES


class LayoutGenerator:
    """Generate random, fully labelled pages from real paragraphs, chunking the long ones."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._random = Random(seed)
        self._paragraphs = [
            text[start : start + _PARAGRAPH_CHARS]
            for text in paragraphs
            for start in range(0, len(text), _PARAGRAPH_CHARS)
        ]

    def page(self) -> str:
        """Generate the HTML for one page."""
        if self._random.random() < 0.15:
            cells = [
                self._marked(_ARTICLE_MARKERS[2:], self._article(), "td"),
                self._part("sidebar", "td"),
            ]
            article = (
                f"<table><tr>{''.join(self._random.sample(cells, 2))}</tr></table>"
            )
        else:
            article = self._marked(_ARTICLE_MARKERS, self._article())
        body = (
            self._some("sidebar", chance=0.2)
            + article
            + self._some("comments", "sidebar")
        )
        if self._random.random() < 0.1:
            body += self._marked([_UNMARKED], self._teasers())
        if self._random.random() < 0.3:
            body = self._marked(_ARTICLE_MARKERS, body)
        header = self._some("notice", "header", "menu", "advert")
        return self._plain(
            header + body + self._some("advert", "form", "menu", "footer")
        )

    def _article(self) -> str:
        headline = self._random.choice(
            ["", "<header><h1>{}</h1></header>", *["<h1>{}</h1>"] * 4]
        )
        parts = [headline.format(self._words(2, 12))]
        tag = self._random.choice(["p", "p", "p", "div"])
        weights = {
            lambda: f"<{tag}>{self._paragraph()}</{tag}>": 24,
            lambda: f"<p>{self._paragraph()} <a>{self._words(1, 3)}</a> {self._words(0, 20)}": 3,
            lambda: self._element(["h2", "h3", "figcaption"], self._words(1, 8)): 2,
            lambda: self._element(
                ["blockquote", "pre", "section"], self._paragraph()
            ): 1,
            lambda: self._element(["ul", "ol"], self._several("<li>{}</li>", 1, 20)): 1,
            lambda: f"<table><tr>{self._several('<td>{}</td>', 1, 5)}</tr></table>": 0.5,
            lambda: self._part(self._random.choice(list(_BOILERPLATE_MARKERS))): 3,
        }
        count = self._random.choice([1, 2, 4, 6, 10, 20])
        parts += [
            make()
            for make in self._random.choices(list(weights), weights.values(), k=count)
        ]
        return self._plain("".join(parts))

    def _part(self, kind: str, tag: str = "div") -> str:
        if kind == "menu":
            inner = self._random.choice(["<li><a>{}</a></li>", "<a>{}</a> | "])
            inner = f"<ul>{self._several(inner, 1, 2)}</ul>"
        elif kind == "sidebar" and self._random.random() < 0.6:
            inner = f"<h3>{self._words(1, 3)}</h3><ul>{self._several('<li><a>{}</a>', 2, 9)}</ul>"
            inner += f"<p>{self._paragraph()}</p>" * (self._random.random() < 0.4)
        elif kind == "comments":
            author = self._element(["b", "div", "h4"], self._words(1, 2))
            count = self._random.randint(1, 4)
            inner = "".join(
                f"<div>{author}<p>{self._paragraph()}</div>" for _ in range(count)
            )
        elif self._random.random() < 0.25:
            inner = f"<p>{self._paragraph()}</p>"
        else:
            inner = f"{self._words(1, 14)} <a>{self._words(0, 2)}</a>"
            inner = self._element(
                ["span", "span", "p", "h1" if kind == "header" else "div"], inner
            )
        return self._marked(_BOILERPLATE_MARKERS[kind].split(), self._plain(inner), tag)

    def _teasers(self) -> str:
        heading = self._element(["h2", "h3", "div"], "<a>{}</a>")
        teaser = self._marked(["<article>", "post", "story"], heading + "<p>{}</p>")
        count = self._random.randint(1, 4)
        return "".join(
            teaser.format(self._words(2, 10), self._words(4, 25)) for _ in range(count)
        )

    def _some(self, *kinds: str, chance: float = 0.55) -> str:
        return "".join(
            self._part(kind) for kind in kinds if self._random.random() < chance
        )

    def _marked(self, markers: Sequence[str], inner: str, tag: str = "div") -> str:
        marker = self._random.choice([markers[0], *self._random.choices(markers, k=2)])
        if marker.startswith("<"):
            return f"{marker}{inner}</{marker[1:]}"
        return f"<{tag} id={marker}>{inner}</{tag}>"

    def _plain(self, inner: str) -> str:
        return (
            self._element(["div", "section"], inner)
            if self._random.random() < 0.3
            else inner
        )

    def _element(self, tags: Sequence[str], inner: str) -> str:
        tag = self._random.choice(tags)
        return f"<{tag}>{inner}</{tag}>"

    def _several(self, template: str, min_words: int, max_words: int) -> str:
        count = self._random.randint(2, 7)
        return "".join(
            template.format(self._words(min_words, max_words)) for _ in range(count)
        )

    def _paragraph(self) -> str:
        return escape(self._random.choice(self._paragraphs))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._paragraph().split()[: self._random.randint(min_words, max_words)]
        )
