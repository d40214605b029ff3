"""Test the cleaning, dashboard and report jobs against hand-computed values."""

import re
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from panelspark.domain import AMOUNT
from panelspark.jobs import analysis
from panelspark.operators import categories, cleaning, entities, extracts, headlines
from panelspark.operators.digest import digest
from panelspark.operators.inspection import stack_extracts, pivot_categories
from panelspark.operators.loading import STANDARD_RULES, fact_rows
from panelspark.plans import inspection, series
from panelspark.sources.folder import read_folder
from panelspark.sources.store import read_released
from tests import brute_force
from tests.compare import assert_rows, collect_rows, read_table_rows
from tests.stops import SimulatedCrash, crash_at_commit
from tests.worked_example import write_extract

ALPHA = "0101 Alpha"
BETA = "0202 Beta, lab."
GAMMA = "0303 Gamma; new"
QTY = Decimal("9000.00")
VALUE = Decimal("3415.00")


@pytest.fixture
def root(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def released(spark, root):
    return partial(read_released, spark, root)


def read_staged_rows(spark, folder):
    return extracts.build_staged_rows(
        extracts.filter_measure_files(read_folder(spark, folder))
    )


def select_overall_scope(panel_df, *columns):
    return panel_df.filter("scope = 'all'").select(*columns)


def test_cleaning_writes_totals_and_cells_and_quarantines_invalid_rows(
    spark, folder, root, released
):
    write_extract(folder, "qtd_aprovada", "13/2024", '"Município";"Total"\nX;1')
    write_extract(folder, "qtd_aprovada", "03/2024", '"Place";"Total"\nX;1')
    assert analysis.clean_folder(spark, folder, root).count() == 11
    assert released("totals").filter("total != cell_sum").isEmpty()
    assert released("cells").count() == 21
    assert_rows(
        released("quarantine").select("source_file", "line_no", "reason"),
        [
            ("amb_qtd_aprovada_132024.csv", 1, "bad_period"),
            ("amb_qtd_aprovada_032024.csv", 0, "no_label_column"),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        analysis.clean_folder,
        analysis.dashboard_from_folder,
        analysis.report_from_folder,
    ],
)
def test_rejects_folder_without_extracts(spark, tmp_path, root, job):
    (tmp_path / "notes.csv").write_text("a;b\n1;2")
    with pytest.raises(FileNotFoundError, match="no file is named amb_"):
        job(spark, tmp_path, root)


def test_dashboard(spark, folder, root, released):
    settings = analysis.Settings(top_categories=2)
    kpis_df = analysis.dashboard_from_folder(spark, folder, root, settings)
    assert_rows(kpis_df, [(QTY, VALUE, 3_000.0, 3_415 / 9_000, 3, 100 / 6, 25.0)])
    assert_rows(
        released("monthly_series").select("period_start", "is_peak"),
        [(date(2024, 1, 1), False), (date(2025, 1, 1), True)],
    )
    top_categories_df = select_overall_scope(
        released("top_categories"), "category", "pct"
    )
    assert_rows(top_categories_df, [(GAMMA, 55.0), (ALPHA, 45.0)])
    assert_rows(
        select_overall_scope(released("top_entities"), "entity_name", "pct"),
        [("Rio Azul", 800 / 9), ("Vila Norte", 100 / 9), ("Campo Seco", 0.0)],
    )
    assert_rows(
        released("year_comparison").select("growth_text"), [("+25.0%",), ("+50.0%",)]
    )
    assert released("growth_extremes").isEmpty()
    assert released("category_completeness").first().excluded_categories == 3
    bands_df = select_overall_scope(released("entity_bands"), "band_no", "entities")
    assert_rows(bands_df, enumerate([1, 1, 0, 0, 0, 0], 1))
    assert_rows(
        select_overall_scope(released("entity_percentiles"), "pctl", "qty"),
        [(25, 2_750.0), (50, 4_500.0), (75, 6_250.0), (90, 7_300.0), (99, 7_930.0)],
    )


def test_rerun_replaces_panels_atomically(spark, folder, root, released):
    analysis.dashboard_from_folder(spark, folder, root)
    write_extract(folder, "qtd_aprovada", "02/2024", '"Município";"Total"\nX;1.900')
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        analysis.dashboard_from_folder(spark, folder, root)
    assert released("cards").first().qty_total == 9_000
    analysis.dashboard_from_folder(
        spark, folder, root, analysis.Settings(series_years=(2024,))
    )
    assert released("cards").first().qty_total == 10_000
    assert_rows(
        released("monthly_series").select("period_label", "is_peak"),
        [("01/2024", True)],
    )


def test_report(spark, folder, root, released):
    top_ranked = (GAMMA, Decimal("4400.00"), 440 / 9, "Rio Azul", 800 / 9)
    report_df = analysis.report_from_folder(spark, folder, root)
    assert_rows(report_df, [(QTY, VALUE, 3, 3, 100 / 6, 25.0, *top_ranked)])
    shape_df = (
        released("shape").filter("measure_name = 'qtd_aprovada'").drop("measure_name")
    )
    assert_rows(shape_df, [(3, 9, 7, 3, 3, 6)])
    extremes_df = released("growth_extremes").select("category", "growth_pct")
    assert_rows(extremes_df, [(ALPHA, -100.0), (BETA, 50.0)] * 2)
    seasonality_rows = (
        released("seasonality").orderBy("category", "ref_year", "ref_month").collect()
    )
    expected_indexes = [2.25, 0.75, 0, 1.2, 0, 1.8, 0, 0, 3]
    assert [row.season_index for row in seasonality_rows] == pytest.approx(
        expected_indexes
    )
    assert_rows(
        released("annual_totals").select("ref_year", "months"), [(2024, 2), (2025, 1)]
    )
    assert released("monthly_statistics").first()[:2] == (2, 4_050)


def test_footnotes_count_as_entities_unless_code_is_required(spark, folder, root):
    write_extract(
        folder, "qtd_aprovada", "03/2024", '"Município";"Total"\nSource: a footnote'
    )
    for require_code, expected_count in [(False, 4), (True, 3)]:
        settings = analysis.Settings(require_code=require_code)
        kpis_df = analysis.dashboard_from_folder(spark, folder, root, settings)
        assert kpis_df.first().entities == expected_count


def test_categories_can_be_ranked_by_amount(spark, folder):
    facts_df = fact_rows(read_folder(spark, folder), STANDARD_RULES).filter(
        "reason IS NULL"
    )
    top_categories_df = select_overall_scope(
        categories.top_categories(facts_df, 2, "amount"), "category", "amount"
    )
    assert_rows(
        top_categories_df, [(GAMMA, Decimal("2000.00")), (ALPHA, Decimal("1344.56"))]
    )


def test_kpi_formatting(spark, folder):
    write_extract(
        folder, "qtd_aprovada", "02/2024", '"Município";"Total"\nX;8.999.991.900'
    )
    write_extract(
        folder, "valor_aprovado", "02/2024", '"Município";"Total"\nX;3.449.996.585,00'
    )
    formatted_df = headlines.format_kpis(
        headlines.compute_kpis(digest(read_staged_rows(spark, folder)))
    )
    assert dict(collect_rows(formatted_df.select("figure", "text"))) == {
        "qty_total": "9.00Bi",
        "amount_total": "R$ 3.4Bi",
        "qty_per_month": "3,000M",
        "avg_ticket": "R$ 0.38",
        "entities": "4",
        "zero_row_pct": "16.7%",
        "growth_pct": "-100.0%",
    }


def test_entities_can_be_grouped_by_code_and_ranked_by_amount(spark, folder):
    clean_df = cleaning.get_clean_rows(read_staged_rows(spark, folder))
    entity_totals_df = entities.sum_by_entity(
        clean_df, key="entity_code", measure=AMOUNT
    )
    top_entities_df = select_overall_scope(
        entities.top_entities(entity_totals_df, 2), "entity_name", "qty"
    )
    assert_rows(
        top_entities_df,
        [("100001", Decimal("1234.56")), ("100002", Decimal("2079.50"))],
    )


def test_series_table_accepts_years_and_measures(spark, odd_dir):
    series_df = series.monthly_series_table(spark, odd_dir, years=(), measures=[AMOUNT])
    assert series_df.columns == [
        "period_label",
        "row_no",
        "amount_text",
        "amount_billions",
    ]
    assert series_df.count() == series.monthly_totals(spark, odd_dir).count()


def test_rejects_identical_comparison_years(spark, odd_dir):
    with pytest.raises(ValueError, match="different years"):
        series.compare_years(spark, odd_dir, (2024, 2024))
    with pytest.raises(ValueError, match="different years"):
        analysis.Settings(2025, 2025)


def parse_stacked_line(header: list[str], fields: list[str]) -> tuple:
    """Return the period, label, code, total and category values of one line."""
    lowercase_header = [name.lower() for name in header]
    role_masks = [
        [name == "periodo" for name in lowercase_header],
        [
            "munic" in name and not re.search("cod|uf|ibge", name)
            for name in lowercase_header
        ],
        [
            bool(re.search("(?s)cod.*mun|ibge", name)) or name == "codigo"
            for name in lowercase_header
        ],
        [name == "Total" for name in header],
        [name == "conteudo" for name in lowercase_header],
    ]
    role_indexes = [mask.index(True) if any(mask) else None for mask in role_masks]
    get_field = dict(enumerate(fields)).get
    category_values = {}
    for index, name in enumerate(header):
        if index not in role_indexes and name not in ("", "Total"):
            category_values.setdefault(name, get_field(index))
    return *map(get_field, role_indexes[:4]), list(category_values.items())


def test_stacking_matches_columns_by_role_and_name(spark, data_dir):
    deliveries = read_table_rows(data_dir, "extract_files")
    deliveries.sort(key=lambda file: (file["modified_at"], file["file_id"]))
    expected = []
    for name, text in {
        file["file_name"]: file["csv_text"] for file in deliveries
    }.items():
        if name_match := re.fullmatch(
            r"amb_(qtd_aprovada|valor_aprovado)_.*\.csv", name
        ):
            nonblank_lines = filter(
                brute_force.trim, text.removeprefix("\ufeff").split("\n")
            )
            header, *rows = [brute_force.fields(line) for line in nonblank_lines] or [
                []
            ]
            numbered_rows = enumerate(rows, 1)
            expected += [
                (name, line_no, name_match[1], *parse_stacked_line(header, row))
                for line_no, row in numbered_rows
            ]
    assert_rows(inspection.stacked_extracts(spark, data_dir), expected)


def test_extracts_with_column_name_collisions_can_be_stacked_and_saved(spark, tmp_path):
    write_extract(tmp_path, "qtd_aprovada", "01/2024", "Município;line_no;a;A\nX;1;2;3")
    write_extract(tmp_path, "qtd_aprovada", "02/2024", "A;MUNICÍPIO\n4;Y")
    stacked_df = stack_extracts(
        extracts.filter_measure_files(read_folder(spark, tmp_path))
    )
    stacked_df.write.parquet(str(tmp_path / "saved"))
    wide_df = pivot_categories(
        spark.read.parquet(str(tmp_path / "saved")), {"odd": "line_no", "capital": "A"}
    )
    result_df = wide_df.select("line_no", "entity_label", "odd", "capital")
    assert_rows(result_df, [(1, "X", "1", "3"), (1, "Y", None, "4")])
    with pytest.raises(ValueError, match="other names"):
        pivot_categories(stacked_df, {"Line_No": "line_no"})


def test_report_counts_files_rows_and_columns_dropped_by_cleaning(
    spark, tmp_path, root
):
    write_extract(
        tmp_path, "qtd_aprovada", "01/2024", "Município;A;;Total\nX;1;;1\nTotal;1;;1"
    )
    write_extract(tmp_path, "qtd_aprovada", "02/2024", "Place;B\nX;2\nY;3")
    write_extract(tmp_path, "qtd_aprovada", "13/2024", "Município;C\nX;4")
    (tmp_path / "amb_valor_aprovado_012024.csv").touch()
    analysis.report_from_folder(spark, tmp_path, root)
    assert_rows(
        read_released(spark, root, "shape"),
        [("qtd_aprovada", 3, 5, 8, 2, 2, 1), ("valor_aprovado", 1, 0, 0, 0, 0, 0)],
    )
