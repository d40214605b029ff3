"""Vocabulary of the published extracts, and the defaults of the reports."""

from datetime import date

# The two measures, as they are spelt in file names and in the measure column.
QUANTITY = "qtd_aprovada"
AMOUNT = "valor_aprovado"
MEASURES = (QUANTITY, AMOUNT)
UNKNOWN_MEASURE = "desconhecido"

# Fixed words of an extract: its first three headers, its margins and its idle cells.
PERIOD_HEADER = "periodo"
MEASURE_HEADER = "conteudo"
LABEL_HEADER = "Município"
TOTAL = "Total"
NO_ACTIVITY_MARKER = "-"

FILE_PREFIX = "amb"
DEFAULT_SOURCE = "AMB"
MAX_ATTEMPTS = 3

# The line number of a file's header, and the status of a file that a load has taken.
HEADER_LINE = 0
LOADED = "loaded"

FIRST_MONTH = date(2024, 1, 1)
LAST_MONTH = date(2026, 1, 1)
SPAN_MONTHS = (
    12 * (LAST_MONTH.year - FIRST_MONTH.year) + LAST_MONTH.month - FIRST_MONTH.month + 1
)
BASE_YEAR = 2024
COMPARED_YEAR = 2025
COMPARISON = (BASE_YEAR, COMPARED_YEAR)

# Volume bands by their lower edge. A band excludes that edge and includes the next one.
VOLUME_BANDS = (
    (0, "< 1K"),
    (1_000, "1K–100K"),
    (100_000, "100K–1M"),
    (1_000_000, "1M–10M"),
    (10_000_000, "10M–100M"),
    (100_000_000, "> 100M"),
)
PERCENTILES = (25, 50, 75, 90, 99)

# Types of one cell's number and of a sum of cells.
CELL_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"
