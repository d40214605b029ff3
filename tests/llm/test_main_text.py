"""Tests for HTML block parsing and main text extraction on held-out layouts."""

import random

import pytest

from panelspark.llm.html_blocks import parse_blocks
from panelspark.llm.main_text import train_extractor, with_main_text
from tests.compare import assert_rows
from tests.llm.corpus import make_df_with_conflicting_columns, random_prose

PAGES_SCHEMA = "page_id bigint, url string, html string"
MENU_HTML = "<ul>" + "<li><a href='/'>Ka lo</a>" * 5 + "</ul>"
SEMANTIC_TEMPLATE = (
    "<body class='has-sidebar'><div class=cookieBanner>{notice}<button>Ok</button></div>"
    f"<header><h1>Site</h1><div role=navigation>{MENU_HTML}</div></header>"
    "<main><div class='post-body'>{first}<div class='ad slot-7'>{notice}</div>{rest}</div>"
    "<section id=comments><h2>Replies</h2><article><p>{aside}</article></section></main>"
    "<aside><p>{aside}</aside><form><label>Mail</label></form><footer>{notice}</footer>"
)
NON_SEMANTIC_TEMPLATE = f"<div>{MENU_HTML}</div><div>{{first}}{{rest}}</div><div>{MENU_HTML}</div><div>{{notice}}</div>"
# Pages with misleading class names or unclosed tags.
MISLEADING_TEMPLATES = {
    "layout name": "<header>{menu}</header><div class=content-sidebar-wrap><main><article>{story}"
    "</article></main><aside>{menu}</aside></div><footer>{notice}</footer>",
    "state name": "<nav>{menu}</nav><div class='post comments-open'>{story}</div>"
    "<div class=comments><p>{aside}</div><footer>{notice}</footer>",
    "inline advert": "<nav>{menu}</nav><article>{story} <span class=ad>{notice}</span>"
    "<span style='display: none'>{aside}</span><video>{notice}</video></article>",
    "open link": "<nav><a href=/>Ka<a href=/>Lo</nav><div>{story}</div><footer>{notice}</footer>",
    "anchor": "<div>{menu}</div><a name=top><div>{story}</div><div>{menu}</div>",
    "teasers": "<nav>{menu}</nav><main><article>{story}</article><div><article><h3><a href=/>"
    "{notice}</a></h3><p>{notice}</article></div></main><footer>{notice}</footer>",
}


@pytest.fixture(scope="module")
def extractor(spark):
    rng = random.Random(16)
    articles = (
        "".join(f"<p>{random_prose(rng, rng.randrange(2, 90))}" for _ in range(6))
        for _ in range(80)
    )
    pages = [
        (0, "", f"<nav>{MENU_HTML}</nav><article>{article}</article>")
        for article in articles
    ]
    return train_extractor(make_df_with_conflicting_columns(spark, pages, PAGES_SCHEMA))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a<b>b</b> \n c<br>d<p>&lt;e&gt;&nbsp;&amp;amp; &#233;",
            ["ab c d", "<e> &amp; é"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>c -->b",
            ["ab"],
        ),
        ("<div>a<div>b</div>c</div></div></p>d", ["a", "b", "c", "d"]),
        ("<svg><svg><text>a</text></svg>b</svg>c<svg/>d<hr>1 < 2", ["cd", "1 < 2"]),
        ("<table><tr><td>a<td>b<tr><td> </table>", ["a", "b"]),
        ("<p>a<span hidden>b<span>c</span>d</span>e<img hidden>f</br>g", ["aef g"]),
        ("<p>a<b hidden>b<p>c</p><div><i hidden>d</div>e", ["a", "c", "e"]),
        ("", []),
    ],
)
def test_parses_html_into_text_blocks(html, texts):
    assert [block.text for block in parse_blocks(html, frozenset())] == texts


def test_paths_follow_implied_end_tags():
    html = "<ul class='topNav no-ads'><li>a<li hidden><a>b</a> c</ul><p>d<p>e<div>f"
    assert [
        (b.linked, set(b.element.path)) for b in parse_blocks(html, frozenset())
    ] == [
        (0, {"<ul>", "top", "nav", "<li>"}),
        (1, {"<ul>", "top", "nav", "<li>", "hidden"}),
        (0, {"<p>"}),
        (0, {"<p>"}),
        (0, {"<div>"}),
    ]


def test_unclosed_link_ends_with_parent_and_named_anchor_is_not_a_link():
    html = "<div><a href=/>ab<p>cd</div>ef<p><a name=top>gh"
    assert [block.linked for block in parse_blocks(html, frozenset())] == [2, 2, 0, 0]


def test_inline_boilerplate_is_a_separate_block_only_outside_running_text():
    html = (
        "<div> <b class=ad>a<b>b</b>c</b>d<b class=ad>e</b></div><p><b class=ad>f</b>g"
    )
    blocks = parse_blocks(html, frozenset(), frozenset(["ad"]))
    assert [block.text for block in blocks if "ad" not in block.element.path] == [
        "de",
        "fg",
    ]


@pytest.mark.parametrize("layout", MISLEADING_TEMPLATES)
def test_extracts_main_text_despite_misleading_markup(spark, extractor, layout):
    rng, rows = random.Random(19), []
    for _ in range(50):
        headline, *blocks = (
            random_prose(rng, n) for n in [6, *rng.sample(range(15, 36), 4)]
        )
        story = f"<h1>{headline}</h1>" + "".join(f"<p>{block}</p>" for block in blocks)
        parts = {
            "story": story,
            "menu": MENU_HTML,
            "notice": random_prose(rng, 6),
            "aside": random_prose(rng, 30),
        }
        rows.append(
            (
                " ".join([headline, *blocks]),
                MISLEADING_TEMPLATES[layout].format(**parts),
            )
        )
    pages = make_df_with_conflicting_columns(spark, rows, "article string, html string")
    assert with_main_text(pages, extractor).filter("text = article").count() >= 45


@pytest.mark.parametrize(
    ("layout", "least_exact"),
    [
        (SEMANTIC_TEMPLATE, 0.98),
        (f"<form class=sidebar-left>{SEMANTIC_TEMPLATE}</form>", 0.98),
        (NON_SEMANTIC_TEMPLATE, 0.9),
    ],
    ids=["marked", "wrapped", "unmarked"],
)
def test_extracts_main_text_from_held_out_layouts(
    spark, extractor, layout, least_exact
):
    rng, rows = random.Random(17), []
    for page_id in range(100):
        blocks = [
            random_prose(rng, rng.randrange(15, 36))
            for _ in range(rng.randrange(3, 12))
        ]
        first, *rest = (f"<p>{block}</p>" for block in blocks)
        boilerplate = {"notice": random_prose(rng, 6), "aside": random_prose(rng, 40)}
        rows.append(
            (
                page_id,
                " ".join(blocks),
                layout.format(first=first, rest="".join(rest), **boilerplate),
            )
        )
    pages = make_df_with_conflicting_columns(
        spark, rows, "page_id bigint, article string, html string"
    )
    assert (
        with_main_text(pages, extractor).filter("text = article").count()
        >= 100 * least_exact
    )


def test_long_and_deeply_nested_pages_are_not_truncated(spark, extractor):
    lines = random_prose(random.Random(18), 200_000).split("\n")
    long_html = f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(lines)}</article><footer>Mi nu</footer>"
    nested_html = f"<nav>{MENU_HTML}</nav>{'<div>' * 20_000}<article><p>{lines[0]}"
    pages = with_main_text(
        make_df_with_conflicting_columns(
            spark, [(0, "", long_html), (1, "", nested_html)], PAGES_SCHEMA
        ),
        extractor,
    )
    assert_rows(pages.select("page_id", "text"), [(0, " ".join(lines)), (1, lines[0])])


def test_trains_and_extracts_on_edge_case_rows(spark, odd_rows):
    def build_html(text):
        return text and f"<nav>{MENU_HTML}</nav><article><p>{text}</article>"

    pages = make_df_with_conflicting_columns(
        spark,
        [(page_id, url, build_html(text)) for page_id, text, url in odd_rows],
        PAGES_SCHEMA,
    )
    extracted = with_main_text(pages, output_column="words").select(
        "page_id", "url", "words", "row"
    )
    expected = [
        (page_id, url, " ".join((text or "").split()), "extra")
        for page_id, text, url in odd_rows
    ]
    assert_rows(extracted, expected)
