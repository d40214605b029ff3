"""Small synthetic test corpora built from made-up words."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelspark.sources.workspace import materialize

SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc key ticket size copies block node labels words lines votes seed item score".split()
_SYLLABLES = "ka lo mi nu pe ra so tu vé zo bri dän".split()


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of one to three syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words, grouped into sentences and lines."""
    words = random_words(rng, count)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def make_documents_df(
    spark: SparkSession, texts: list[str | None], source: str = "web"
) -> DataFrame:
    """Build a multi-partition DataFrame of documents with IDs starting at 0."""
    return make_df_with_conflicting_columns(
        spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Build a DataFrame with extra columns that conflict with the operators' internal names."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return materialize(
        spark.createDataFrame(rows, schema).coalesce(3).withColumns(extra_columns)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, ties and duplicates."""
    rng = random.Random(7)
    shared_text = random_prose(rng, 60)
    long_text = random_prose(rng, 170_000)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n", None),
        (4, shared_text, "a"),
        (4, shared_text, "a"),
        (4, random_prose(rng, 30), "b"),
        (None, shared_text, "b"),
        (None, random_prose(rng, 40), None),
        (None, None, None),
        (-5, "one", "B"),
        (6, long_text, "é"),
        (7, "x" * 300_000, "b"),
        (2**62, "nul\x00l \u00a0 no\u2028break 😀 İß\x0b" + shared_text, ""),
    ]
