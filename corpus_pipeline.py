"""Five-stage pipeline that turns raw documents into token files for training.

The stages are toxicity filtering, near-duplicate removal, benchmark decontamination, resampling
to the target source weights, and writing token records.
Each stage writes its output as Parquet to the shared folder, where the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import queries
from panelspark.llm.decontamination import decontaminate
from panelspark.llm.mixing import mix_sources
from panelspark.llm.near_duplicates import drop_near_duplicates
from panelspark.llm.tables import read_table
from panelspark.llm.toxicity import drop_toxic, labelled_texts, train_scorer
from panelspark.sources.paths import escape_glob
from panelspark.sources.workspace import resolve_output_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels; null and empty texts are kept."""
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_scorer(labelled_texts(examples, labels)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group.

    Repeated rows and empty texts count as duplicates.
    """
    return drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cover at least half of any benchmark item; null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights.

    Each document appears zero, one or two times and keeps its id. Null counts as its own source.
    """
    return mix_sources(docs, **queries.MIX_OPTIONS)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one token record per row, including duplicates and null texts, and read them back."""
    return queries.round_trip_token_records(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_leaks),
    ("mixing", mixed),
    ("token_records", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; empty input yields no records."""
    folder = resolve_output_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(escape_glob(f"{folder}/{name}"))
    return docs
