"""Parsing of the HTML elements that can contain an extract.

Spark's ``xpath`` needs well-formed XML and result pages are not, so this step runs in Python.
A page is tokenised into ``tags`` and ``texts``, where ``texts[i]`` is the text after ``tags[i]``.
An element is represented as a slice of both lists.
"""

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style)(?=[\s/>]){_REST_OF_TAG}.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)
      | (/?[a-z][^\s/>]*+){_REST_OF_TAG}
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ROW_END_TAGS = {
    "tr",
    "/tr",
    "thead",
    "/thead",
    "tbody",
    "/tbody",
    "tfoot",
    "/tfoot",
    "/table",
}
_CELL_END_TAGS = _ROW_END_TAGS | {"td", "/td", "th", "/th"}
_OUTPUT_BATCH_CHARS = 1 << 19


def _tokenize_html(html: str) -> tuple[list[str], list[str]]:
    parts = _MARKUP.split(html)
    tags = ["", *(tag.lower() if tag else "" for tag in parts[2::3])]
    texts = map(unescape, parts[::3])
    return tags, [
        "\n" + text if tag == "br" else text for tag, text in zip(tags, texts)
    ]


def _find_first_element(tags: list[str], tag_name: str, end_tags: set[str]) -> slice:
    if tag_name not in tags:
        return slice(0, 0)
    start, depth = tags.index(tag_name), 0
    for index in range(start, len(tags)):
        depth += (tags[index] == tag_name) - (tags[index] in end_tags)
        if not depth:
            return slice(start, index)
    return slice(start, len(tags))


class _Table:
    """Parser state for one table; each cell is stored as a ``[start, stop]`` token range."""

    def __init__(self) -> None:
        self.rows: list[list[list]] = []
        self.in_row = self.in_cell = False

    def meet(self, tag: str, index: int) -> None:
        if self.in_cell:
            self.rows[-1][-1][1] = index
        self.in_cell = tag in ("td", "th")
        if tag == "tr" or (self.in_cell and not self.in_row):
            self.rows.append([])
            self.in_row = True
        elif tag in _ROW_END_TAGS:
            self.in_row = False
        if self.in_cell:
            self.rows[-1].append([index, None])


def _extract_largest_table(tags: list[str], texts: list[str]) -> list[list[str]]:
    tables, open_tables = [], []
    for index, tag in enumerate(tags):
        if tag == "table":
            tables.append(_Table())
            open_tables.append(tables[-1])
        elif open_tables and tag in _CELL_END_TAGS:
            open_tables[-1].meet(tag, index)
            if tag == "/table":
                open_tables.pop()
    rows = max((table.rows for table in reversed(tables)), key=len)
    return [["".join(texts[start:stop]) for start, stop in row] for row in rows]


def _parse_page(html: str) -> dict:
    tags, texts = _tokenize_html(html)
    head = _find_first_element(tags, "head", {"/head", "body"})
    return {
        "pre": (
            "".join(texts[_find_first_element(tags, "pre", {"/pre"})])
            if "pre" in tags
            else None
        ),
        "body": "".join(texts[: head.start] + texts[head.stop :]),
        "table": _extract_largest_table(tags, texts) if "table" in tags else None,
    }


def _parse_page_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield parsed pages in small batches to limit memory use.

    An Arrow batch takes many times more memory once converted to Python objects.
    """
    str_type = pa.string()
    page_type = pa.struct(
        {"pre": str_type, "body": str_type, "table": pa.list_(pa.list_(str_type))}
    )
    for pages in batches:
        buffer, buffered_chars = [], 0
        for page_number, page in enumerate(pages, 1):
            html = page.as_py() or ""
            buffer.append(_parse_page(html))
            buffered_chars += len(html)
            if buffered_chars >= _OUTPUT_BATCH_CHARS or page_number == len(pages):
                yield pa.array(buffer, page_type)
                buffer, buffered_chars = [], 0


def extract_page_parts(html: Column) -> Column:
    """Extract the first ``pre``, the ``body`` and the largest ``table``'s cells as a text struct.

    Entities are decoded and ``<br>`` becomes a line feed; comments, scripts and styles are dropped.
    The largest table has the most rows, excluding nested tables; ties go to the last one opened.
    ``pre`` and ``table`` are null if the element is missing, and a null page is treated as empty.
    """
    return_type = "struct<pre: string, body: string, table: array<array<string>>>"
    return arrow_udf(_parse_page_batches, return_type)(html)
