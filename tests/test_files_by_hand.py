"""Test queries on extract files and staged rows against hand-computed results."""

from datetime import date
from decimal import Decimal

from panelspark.domain import AMOUNT, QUANTITY
from panelspark.plans import analysis
from panelspark.sources.store import read_released
from tests.by_hand import delivery, make_staged_line
from tests.compare import assert_rows

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
FIRST, SECOND, THIRD = (f"amb_{QUANTITY}_a1_0{month}2024.csv" for month in (1, 2, 3))
AREA_ROW = ("a1", "One", None)


def test_pending_extracts(answer):
    files = [
        delivery(FIRST, ""),
        delivery(FIRST, "a"),
        delivery(SECOND.upper(), "a\nb"),
    ]
    pending_df = answer("pending_extracts", areas=[AREA_ROW], extract_files=files)
    assert pending_df.count() == 49
    assert_rows(
        pending_df.filter(
            f"period_start < '2024-03-01' AND measure_name = '{QUANTITY}'"
        ),
        [
            (
                SECOND,
                "a1",
                QUANTITY,
                FEB,
                "02/2024",
                "qabr2402.dbf",
                "Fev/2024 [qtd_aprovada]",
            )
        ],
    )


def test_file_manifest(answer):
    files = [
        delivery("valor_QTD_132024.csv", "old", day=2),
        delivery("valor_QTD_132024.csv", "\ufeffé\r\n\r\nx", day=2),
        delivery("valor_QTD_132024.csv", "older"),
        delivery("Valor_012025.csv", "h\n"),
        delivery("notes.csv", "h\nx"),
        delivery("qtd_012024.CSV", "h\nx"),
    ]
    assert_rows(
        answer("file_manifest", extract_files=files),
        [
            ("Valor_012025.csv", 1, 1, 4, 2, 0, AMOUNT, "01/2025", 2025, 1, "empty"),
            ("notes.csv", 2, 1, 5, 3, 1, "desconhecido", None, None, None, "undated"),
            (
                "valor_QTD_132024.csv",
                3,
                3,
                2,
                10,
                1,
                QUANTITY,
                "13/2024",
                2024,
                13,
                "ready",
            ),
        ],
    )


def test_header_roles(answer):
    header = 'PERIODO;periodo;Conteudo;Cod. Município;" Município ";;Total;TOTAL'
    assert_rows(
        answer(
            "header_roles", extract_files=[delivery("a", header), delivery("b", "")]
        ),
        [
            (1, 1, "PERIODO", "period", False),
            (1, 2, "periodo", "category", False),
            (1, 3, "Conteudo", "measure", False),
            (1, 4, "Cod. Município", "code", True),
            (1, 5, "Município", "label", False),
            (1, 6, "", "blank", False),
            (1, 7, "Total", "total", False),
            (1, 8, "TOTAL", "category", False),
        ],
    )


def test_union_column_profile(answer):
    file_contents = {FIRST: "A;;A;B\n-;1;2;3\n ;1;2", SECOND: "B\n-", THIRD: "C"}
    assert_rows(
        answer(
            "union_column_profile",
            extract_files=list(map(delivery, file_contents, file_contents.values())),
        ),
        [
            (QUANTITY, "A", 1, 1, 1, 2),
            (QUANTITY, "B", 2, 2, 1, 1),
            (QUANTITY, "C", 1, 0, 0, 3),
        ],
    )


def test_preview_rows(answer):
    files = [
        delivery(THIRD, "h\nc\nd"),
        delivery(FIRST, "h\nsuperseded"),
        delivery(FIRST, "h", day=2),
        delivery(SECOND, 'h\n\n "a;1" ;2\nTotal'),
    ]
    assert_rows(
        answer("preview_rows", extract_files=files),
        [
            (QUANTITY, 1, SECOND, 1, ["a;1", "2"]),
            (QUANTITY, 2, SECOND, 2, ["Total"]),
            (QUANTITY, 3, THIRD, 1, ["c"]),
        ],
    )


def test_dataset_profile(answer):
    lines = [
        make_staged_line(
            "100001 X", "1/2025", cells=[("A", "-"), ("B", "1"), (None, "-")]
        ),
        make_staged_line("100002", "02/2024", cells=None),
        make_staged_line(None, "02/2024", cells=[("A", None)]),
        make_staged_line("Total", cells=[("C", "-")]),
        make_staged_line("100003 Y", "13/2024", measure=AMOUNT),
        make_staged_line("100004 Z", measure="other"),
    ]
    assert_rows(
        answer("dataset_profile", wide_rows=lines),
        [
            (QUANTITY, 4, 3, 2, 2, 2, 1, 1, 2, ["02/2024", "01/2025"]),
            (AMOUNT, 1, 0, 0, 0, 0, 0, 0, 0, []),
        ],
    )


def test_unpivot_wide_rows_quarantines_invalid_rows(spark, answer, tmp_path):
    lines = [
        make_staged_line(
            "010008  Vale ",
            cells=[("A", "1.234,565"), ("A", "1.5"), ("B", "-"), (None, "1")],
        ),
        make_staged_line("TOTAL", cells=[("A", "1")]),
        make_staged_line("Late", "00/2024", measure="other"),
        make_staged_line("Odd", measure=None),
    ]
    id_values = ("f", 1, QUANTITY, JAN, "010008", "Vale")
    non_null_rows = [
        (*id_values, "A", Decimal(value), Decimal(value))
        for value in ("1234.57", "15.00")
    ]
    assert_rows(
        answer("unpivot_wide_rows", wide_rows=lines),
        [*non_null_rows, (*id_values, "B", None, 0)],
    )
    analysis.unpivot_wide_rows(spark, tmp_path, tmp_path / "output")
    quarantine_df = read_released(spark, tmp_path / "output", "quarantine")
    expected = [("Late", "bad_period"), ("Odd", "bad_measure")]
    assert_rows(quarantine_df.select("entity_label", "reason"), expected)


def test_distinct_periods(answer):
    lines = [make_staged_line("X", f"{month}/2024") for month in range(1, 13)]
    lines += [
        make_staged_line("X", period, measure=AMOUNT)
        for period in ("12/2024", "01/2025")
    ]
    assert_rows(
        answer("distinct_periods", wide_rows=lines).filter(
            "period_start >= '2024-11-01'"
        ),
        [
            (date(2024, 11, 1), "11/2024", 2024, True, False, True),
            (date(2024, 12, 1), "12/2024", 2024, True, True, True),
            (date(2025, 1, 1), "01/2025", 2025, False, True, False),
        ],
    )


def test_peak_month(answer):
    totals = {"01/2024": "5", "02/2024": "7", "03/2024": "7", "01/2025": "7"}
    lines = [
        make_staged_line("X", *period_total, measure=measure)
        for period_total in totals.items()
        for measure in (QUANTITY, AMOUNT)
    ]
    assert_rows(
        answer(
            "peak_month", wide_rows=[*lines, make_staged_line("X", "04/2024", "99")]
        ),
        [("all", FEB, 7), ("2024", FEB, 7), ("2025", date(2025, 1, 1), 7)],
    )


def test_entity_box_stats(answer):
    # Q1 is 11.5 and Q3 is 14.5, so the 1.5 * IQR outlier fences are 7 and 19.
    totals = ["6", "11", "12", "13", "14", "15", "19", "0", "-3"]
    lines = [make_staged_line(f"P{total}", total=total) for total in totals] + [
        make_staged_line("100001 ", total="50")
    ]
    expected_stats = (7, 6.0, 11.5, 13.0, 14.5, 19.0, 90 / 7, 11.0, 19.0, 1)
    assert_rows(
        answer("entity_box_stats", wide_rows=lines),
        [("all", *expected_stats), ("2024", *expected_stats)],
    )


def test_zero_production_streaks(answer):
    totals = [
        (1, "-"),
        (2, "3"),
        (2, "-3"),
        (3, "0"),
        (4, "8"),
        (5, "0"),
        (7, "0"),
        (8, "x"),
    ]
    lines = [
        make_staged_line("100001 X", f"{month}/2024", total) for month, total in totals
    ]
    assert_rows(
        answer(
            "zero_production_streaks",
            wide_rows=[*lines, make_staged_line("Y"), make_staged_line("Y", "02/2024")],
        ),
        [
            ("100001", JAN, MAR, 3, False, True),
            ("100001", date(2024, 7, 1), date(2024, 8, 1), 2, True, False),
        ],
    )
