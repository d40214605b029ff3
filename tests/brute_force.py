"""Naive reference parsers for pages, lines and numbers, used to verify the Spark expressions."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

from panelspark.functions.text import WHITE_SPACE


def trim(text: str) -> str:
    return text.strip(WHITE_SPACE)


def number(raw: str) -> Decimal | None:
    digits = trim(raw).strip('"').replace(".", "")
    if not re.fullmatch(r"[+-]?[0-9]{1,15}(,[0-9]+)?", digits):
        return None
    return Decimal(digits.replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_UP)


def fields(line: str) -> list[str]:
    """Parse a semicolon-delimited line into trimmed fields.

    After splitting on quotes, odd-indexed segments are quoted text, and an empty segment between
    two of them is an escaped quote.
    """
    segments = line.split('"')
    values = [""]
    for index, segment in enumerate(segments):
        if index % 2:
            values[-1] += segment
        elif not segment and 0 < index < len(segments) - 1:
            values[-1] += '"'
        else:
            first, *rest = segment.split(";")
            values[-1:] = [values[-1] + first, *rest]
    return [trim(text) for text in values]


@dataclass
class Element:
    tag: str
    children: list = field(default_factory=list)

    def text(self) -> str:
        if self.tag in ("script", "style", "head"):
            return ""
        parts = (
            child if isinstance(child, str) else child.text() for child in self.children
        )
        return "\n" if self.tag == "br" else "".join(parts)

    def find(self, *tags: str, stop_at: str = "") -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element) and child.tag != stop_at:
                if child.tag in tags:
                    yield child
                yield from child.find(*tags, stop_at=stop_at)


class Page(HTMLParser):
    """An HTML page parsed into an element tree with the standard library's parser."""

    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.root = Element("")
        self.open = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        for implied_tag in {"td": ["td", "th"], "th": ["td", "th"], "tr": ["tr"]}.get(
            tag, []
        ):
            self.handle_endtag(implied_tag)
        self.open[-1].children.append(Element(tag))
        if tag not in ("br", "meta", "hr"):
            self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        for depth, element in reversed(list(enumerate(self.open))):
            if element.tag == tag:
                del self.open[depth:]
            if element.tag in (tag, "table"):
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def has_content(self) -> bool:
        return any(self.root.find("pre", "table"))

    def largest_table(self) -> list[tuple[list[str], str]]:
        """Return the cells and CSV line for each row of the table with the most rows."""
        tables = [
            list(table.find("tr", stop_at="table")) for table in self.root.find("table")
        ]
        parsed_rows = []
        for row in sorted(tables, key=len)[-1] if tables else []:
            texts = [cell.text() for cell in row.find("td", "th", stop_at="table")]
            cells = [trim(text.replace("\n", " ")) for text in texts]
            escaped = (cell.replace('"', '""') for cell in cells)
            quoted = (
                f'"{cell}"' if re.search('[;"]', cell) else cell for cell in escaped
            )
            parsed_rows.append((cells, ";".join(quoted)))
        return parsed_rows

    def payload(self) -> tuple[str | None, str | None]:
        """Return the extraction method and the extracted payload."""
        if self.has_content():
            first_pre = next(self.root.find("pre"), Element(""))
            for method, element in (("pre", first_pre), ("body", self.root)):
                if ";" in element.text():
                    return method, trim(element.text())
        if any(self.root.find("table")):
            return "table", "\n".join(line for _, line in self.largest_table())
        return None, None

    def reason(self) -> str | None:
        if not self.has_content():
            return "no_content"
        return None if "\n" in (self.payload()[1] or "") else "no_data"


def pages_by_request(pages: list[dict]) -> dict[tuple, list[tuple[int, Page]]]:
    """Group page IDs and parsed pages by request, in fetch order."""
    requests = defaultdict(list)
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        request_key = page["area_code"], page["period_start"], page["measure_name"]
        requests[request_key].append((page["page_id"], Page(page["html"])))
    return requests
