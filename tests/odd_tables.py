"""Small input tables with dirty data. All names, values and malformed text are synthetic."""

import html
import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.domain import MEASURES
from panelspark.sources.tables import SCHEMAS

AREAS = ["a1", "a2", "a 3%", "b/4:x"]
CODES = [
    f"{number:06d}"
    for number in (1, 42, 100001, 100002, 200002, 300003, 400004, 500000)
]
NAMES = [
    "Rio Azul",
    "Rio Azul",
    "Vale",
    "São Jó",
    'O "Alto"; & <B>',
    "Ｚeta",
    "𝒜lba",
    "Capital",
]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "\xa0",
        "Total",
        "TOTAL",
        " total ",
        "Total Geral",
        "rio azul",
        "Vale ",
    ),
    *(
        "\tVale\u2003",
        "SAO JO",
        "Sa\u0303o Jo\u0301",
        "Vala",
        "Rio Azu",
        "Capitall",
        "x" * 300,
    ),
    *(
        "123456",
        "123456 Total",
        "1234567 X",
        "12345 Y",
        "١٢٣٤٥٦ Z",
        " 100001 Vale",
        "𝒜lb",
    ),
]
CATEGORIES = [
    f"{number:04d} Kind {'long ' * (number % 11)}{number}" for number in range(1, 13)
]
EDGE_CASE_CATEGORIES = [
    "Total",
    "total",
    "",
    "abc",
    '0099 A; "b"',
    "0098 Comunicação",
    "0097 𝒜.`x`",
]
EDGE_CASE_NUMBERS = [
    *("-", "-", "", " ", "...", "n/d", "1,2,3"),
    *("0", "-0", "+7", "-5,5", "1.5", "1.234,565", "2,00"),
    *(
        "0,004",
        "-0,005",
        ",5",
        "5,",
        " 12\xa0",
        '"1.000"',
        '" 3"',
        '"-"',
        "1e3",
        "NaN",
        "٣",
        "1 0",
    ),
    *("999.999.999.999", "1234567890123456", "000000000000007", "1,2.5", ".5", "-.5"),
]
EDGE_CASE_PERIODS = [
    "1/2024",
    "13/2024",
    "00/2024",
    "01/1899",
    "01/1900",
    " 01/2024",
    "2024-01",
    "",
]
EDGE_CASE_HEADERS = [
    "",
    "PERIODO",
    "Codigo",
    "cod_mun",
    "IBGE",
    "UF município",
    "MUNICIPIO",
    "Total",
]
MONTHS = [(year, month) for year in (2024, 2025) for month in range(1, 13)] + [
    (2026, 1)
]
START_TIME = datetime(2025, 6, 28, 23)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, seed: int) -> str:
    """Generate and write all input tables. Output is deterministic for a given seed."""
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet",
            table_name,
            list(getattr(DirtyDataGenerator(seed), table_name)()),
        )
    return str(output_dir)


class DirtyDataGenerator(Random):
    """Generates the rows of each input table through a method named after that table."""

    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self):
        return START_TIME + timedelta(
            hours=self.choice([0, 1, 48, 49, 50, 2000, -9000])
        )

    def number(self):
        return self.mostly(
            f"{self.randrange(3000):,}".replace(",", "."), EDGE_CASE_NUMBERS, 0.35
        )

    def label(self):
        code, name = self.choice(list(zip(CODES, NAMES)))
        return self.mostly(f"{code} {name}", EDGE_CASE_NAMES, 0.25)

    def areas(self):
        return zip(AREAS, AREAS, ["North", "North", None, "?"])

    def municipalities(self):
        area_codes = [*AREAS, "unlisted", None, "a1", "a1", "a2", "a2"]
        entity_codes = [*CODES[1:], "700007", "800008", "900009"]
        return zip(entity_codes, [*NAMES[1:], "Vale", "Valo", ""], area_codes)

    def population(self):
        for _ in range(50):
            residents = self.mostly(self.randrange(1, 10**5), [None, 0, -1], 0.3)
            published_date = self.choice([None, date(2024, 1, 1), date(2025, 1, 1)])
            yield self.choice(CODES[1:]), self.randrange(
                2022, 2028
            ), residents, published_date

    def production(self):
        ids = itertools.count(-5)
        for year, month in [*MONTHS, (2023, 12), (2024, 13), (2025, 0), (2027, 3)]:
            entities = [*zip(CODES, NAMES), (None, "Vale"), ("", "Nowhere")]
            for (code, name), category in itertools.product(
                self.sample(entities, 8), CATEGORIES
            ):
                for measure in self.sample(MEASURES * 2, self.choice([0, 1, 2, 2, 3])):
                    qty = self.mostly(
                        self.randrange(1, 60), [None, 0, -9, 1000, 10**9], 0.1
                    )
                    amount = self.mostly(
                        Decimal(self.randrange(-99, 10**5)) / 100, [None]
                    )
                    values = (qty, None) if measure == MEASURES[0] else (None, amount)
                    file_name = f"amb_{measure}_a1_{month:02d}{year}.csv"
                    yield (
                        next(ids),
                        self.mostly(f"{month:02d}/{year}", ["", "1/2024"], 0.01),
                        *(
                            year,
                            month,
                            self.mostly(
                                name, EDGE_CASE_NAMES, 0.3 if code is None else 0.01
                            ),
                        ),
                        *(code, self.mostly(category, EDGE_CASE_CATEGORIES, 0.03)),
                        *self.mostly(values, [(qty, amount)]),
                        self.choice(["AMB", "", None]),
                        self.mostly(self.moment(), [None]),
                        self.mostly(file_name, [None, "", " "], 0.03),
                    )

    def wide_rows(self):
        for line_no in range(900):
            year, month = self.choice(MONTHS)
            cells = [
                (
                    self.mostly(category, [None, *EDGE_CASE_CATEGORIES]),
                    self.mostly(self.number(), [None]),
                )
                for category in self.choices(CATEGORIES, k=self.randrange(4))
            ]
            row = (
                f"file{line_no % 7}",
                line_no % 40,
                self.mostly(
                    f"{month:02d}/{year}", [None, "01/2024\n", *EDGE_CASE_PERIODS], 0.08
                ),
                self.mostly(self.choice(MEASURES), [None, "", "QTD_APROVADA"], 0.05),
                self.label(),
                self.mostly(cells, [None, [None, *cells]]),
                self.mostly(self.number(), [None, "-"], 0.3),
            )
            for _ in range(self.mostly(1, [2, 3])):
                yield *row, self.moment()

    def grid(self, period):
        """Generate the header and data rows of one extract."""
        header = [
            "periodo",
            "conteudo",
            "Município",
            *self.sample(CATEGORIES[:5], 3),
            "Total",
        ]
        header = [
            self.mostly(name, EDGE_CASE_HEADERS + EDGE_CASE_CATEGORIES + header, 0.08)
            for name in header
        ]
        if self.random() < 0.2:
            self.shuffle(header)
        rows = [header]
        labels = [self.label() for _ in range(self.randrange(5))]
        labels += self.mostly(["Total"], [[]], 0.4)
        for label in labels:
            dimensions = {
                "periodo": self.mostly(period, EDGE_CASE_PERIODS),
                "Município": label or "",
            }
            fields = [dimensions.get(name, self.number()) for name in header]
            rows.append(self.mostly(fields, [fields[:2], fields[:-1], [*fields, "9"]]))
        return rows

    def delimited(self, rows):
        def format_field(text):
            quoted = '"' + text.replace('"', '""') + '"'
            return self.mostly(
                quoted if len(text) > 8 else text, [quoted, f" {quoted} ", text]
            )

        line_end = self.choice(["\n", "\r\n", "\n \n"])
        text = line_end.join(";".join(map(format_field, row)) for row in rows)
        offset = self.randrange(len(text))
        return (
            text[:offset]
            + self.mostly("", ['"', '""', ";", "\r", "\u2028"], 0.4)
            + text[offset:]
        )

    def extract_files(self):
        for file_id, header in enumerate(
            itertools.permutations(EDGE_CASE_HEADERS, 2), 1000
        ):
            text = (
                ";".join([*header, *EDGE_CASE_CATEGORIES, *header])
                + "\n01/2025;000042 X;3;4"
            )
            yield file_id, f"amb_qtd_aprovada_{file_id}_012025.csv", START_TIME, text
        for file_id in range(260):
            year, month = self.choice([*MONTHS[9:16], (2024, 13)])
            name = f"amb_{self.choice(MEASURES)}_{self.choice(AREAS)}_{month:02d}{year}.csv"
            nonstandard_names = [
                name.upper(),
                name + ".bak",
                name[-10:],
                "notes.csv",
                "x_VALOR_" + name[4:],
            ]
            text = self.delimited(self.grid(f"{month:02d}/{year}"))
            text = self.choice(["", "\ufeff", "\ufeff\r\n"]) + self.mostly(
                text, ["", " \n"], 0.05
            )
            yield file_id, self.mostly(
                name, nonstandard_names
            ), self.moment(), text + self.choice(["", "\n"])

    def page(self):
        rows = [row[2:] for row in self.grid("")]
        payload = html.escape(
            self.delimited([["Município", "Total"], *rows][self.randrange(2) :])
        )
        cell_end, row_end = self.choice([("</td>", "</tr>"), ("", ""), ("</TD>\n", "")])
        table = "".join(
            "<TR>"
            + "".join(
                f"<td title='>'>{html.escape(cell.replace(';', '<br>'))}{cell_end}"
                for cell in row
            )
            + row_end
            for row in rows
        )
        fragments = [
            *[f"<pre>\n{payload} </pre>", f"<table><tbody>{table}</tbody></table>"] * 2,
            *(
                "<pre></pre>",
                "<table></table>",
                "<p>" + "sem resposta&hellip; " * 30 + "</p>",
            ),
            "<table><tr><th>a<br/>b&nbsp;<td><table><tr><td>1<tr><td>&quot;</table><tr></table>",
            "<script>var x = '<table>';</script><!-- <pre>a;b</pre> -->",
            payload.replace("\n", "<BR>"),
        ]
        body = "".join(self.sample(fragments, self.randrange(3)))
        return f"<!DOCTYPE html><html><head><title>a;b</title></head><body>{body}</body></html>"

    def result_pages(self):
        for page_id in range(320):
            request = (
                self.mostly(self.choice(AREAS), ["elsewhere"], 0.05),
                date(
                    *self.choice([*MONTHS[:11], (2023, 12)]), self.mostly(1, [2], 0.03)
                ),
                self.mostly(self.choice(MEASURES), ["other"], 0.03),
            )
            request = self.mostly(request, [("a1", date(2024, 1, 1), MEASURES[0])])
            yield page_id, *request, self.moment(), self.mostly(
                self.page(), [None, ""], 0.1
            )
