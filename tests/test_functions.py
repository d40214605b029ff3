"""Tests for column expressions. The malformed inputs are synthetic."""

import itertools
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from panelspark.functions import (
    delimited,
    file_names,
    formatting,
    labels,
    numbers,
    periods,
    text,
)
from tests import brute_force


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that applies a column function to values and collects the results."""

    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    sizes = range(max_length + 1)
    return [
        "".join(chars)
        for size in sizes
        for chars in itertools.product(alphabet, repeat=size)
    ]


def test_split_fields_matches_brute_force_on_all_short_lines(apply):
    lines = generate_all_strings('a;" é', 7)
    assert apply(delimited.split_fields, lines) == [
        brute_force.fields(line) for line in lines
    ]


def test_split_fields_handles_very_long_lines(apply):
    lines = ['"a;""b" ;' * 50_000, '"' + '""x' * 50_000, "1;" * 100_000]
    assert apply(delimited.split_fields, lines) == [
        brute_force.fields(line) for line in lines
    ]


def test_splits_and_counts_lines_in_all_short_files(apply):
    files = generate_all_strings("a\n\r \ufeff", 5)
    raw_lines = [
        file.removeprefix("\ufeff").replace("\r\n", "\n").split("\n") for file in files
    ]
    expected = [[line for line in lines if line.strip()] for lines in raw_lines]
    assert apply(delimited.text_lines, files) == expected
    assert apply(delimited.has_data_line, files) == [
        len(lines) > 1 for lines in expected
    ]
    assert apply(delimited.data_line_count, files) == [
        len(lines[1:]) for lines in expected
    ]


def test_parse_number_matches_brute_force(apply):
    cells = generate_all_strings('05.,-" ', 5) + [
        "9" * 15,
        "9" * 16,
        "9" * 15 + ",999",
        "1" + ".000" * 5,
    ]
    cells += [
        "1,004" + "9" * 60,
        "+1",
        "1e3",
        "NaN",
        "٣",
        "\xa01\t",
        "1\n",
        "1d",
        "\x001",
    ]
    assert apply(numbers.parse_number, cells) == [
        brute_force.number(cell) for cell in cells
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**14), 10**14, places=2), min_size=50, max_size=50))
def test_format_and_parse_number_round_trip(apply, values):
    def round_trip(value):
        return numbers.parse_number(formatting.format_localized_number(value, 2))

    assert apply(round_trip, values, "decimal(18,2)") == values


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a;" ').map(str.strip), min_size=1), min_size=30, max_size=30
    )
)
def test_join_and_split_fields_round_trip(apply, rows):
    def round_trip(fields):
        return delimited.split_fields(delimited.join_fields(fields))

    assert apply(round_trip, rows, "array<string>") == rows


@pytest.mark.parametrize(
    "half_even, mode", [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_rounded_ratio_avoids_double_rounding(apply, half_even, mode):
    pairs = [
        *itertools.product(range(-25, 26), (-8, 0, 3, 8, 200)),
        (10**12 - 1, 2 * 10**14),
    ]
    actual = apply(
        lambda pair: numbers.rounded_ratio(pair[0], pair[1], 2, half_even=half_even),
        map(list, pairs),
        "array<bigint>",
    )
    two_places = Decimal("0.01")
    assert actual == [
        (Decimal(a) / b).quantize(two_places, mode) if b else None for a, b in pairs
    ]


def test_parses_label_code_name_and_footer_flag(apply):
    cases = {
        "000042 Lago": ("000042", "Lago", False),
        "1234567 X": ("123456", "7 X", False),
        "123456": ("123456", "", False),
        " 123456 X": (None, "123456 X", False),
        "123456\xa0tOTAL\t": ("123456", "tOTAL", True),
        "Total Geral": (None, "Total Geral", False),
        None: (None, None, False),
    }
    parsers = (labels.label_code, labels.label_name, labels.is_footer)
    actual = apply(lambda label: struct(*(parser(label) for parser in parsers)), cases)
    assert actual == list(cases.values())


def test_parses_periods_and_rejects_empty_calendar_range(apply):
    valid = {"1/2024": date(2024, 1, 1), "12/1900": date(1900, 12, 1)}
    invalid = [
        "13/2024",
        "0/2024",
        "01/1899",
        "01/24",
        "001/2024",
        "01/2024\n",
        "",
        None,
    ]
    assert (
        apply(periods.parse_period, [*valid, *invalid])
        == [*valid.values()] + [None] * 8
    )
    with pytest.raises(ValueError, match="empty"):
        periods.month_calendar(date(2025, 1, 1), date(2024, 1, 1))


def test_parses_measure_and_period_from_file_names(apply):
    names = ["x_QTD_valor_132024.csv", "amb_valor_aprovado_.csv", "a_012024.CSV"]
    assert apply(file_names.name_measure, names) == [
        "qtd_aprovada",
        "valor_aprovado",
        "desconhecido",
    ]
    assert apply(file_names.prefix_measure, names) == [None, "valor_aprovado", None]
    assert apply(
        lambda name: file_names.parse_file_period(name)["ref_month"], names
    ) == [13, None, None]


def test_in_millions_rounds_half_to_even(apply):
    values = [
        Decimal(250_000),
        Decimal(350_000),
        Decimal("250000.01"),
        Decimal(-1_234_550_000),
    ]
    expected = ["0.2M", "0.4M", "0.3M", "-1,234.6M"]
    assert apply(formatting.in_millions, values, "decimal(28,2)") == expected


def test_format_growth_pct_preserves_sign_when_rounding_to_zero(apply):
    cases = {
        10_000: "+0.0%",
        9_999: "-0.0%",
        10_025: "+0.2%",
        10_035: "+0.4%",
        10**6: "+9900.0%",
    }
    actual = apply(
        lambda value: formatting.growth_text(lit(10_000), value), cases, "bigint"
    )
    assert actual == list(cases.values())


def test_fold_name_lowercases_trims_and_strips_accents(apply):
    names = ["\xa0São JOÃO ", "Sa\u0303o", "Øst", "", None]
    assert apply(text.fold_name, names) == ["sao joao", "sao", "øst", "", None]
