"""Helpers for the corpus tables, stored as ``{data_dir}/{name}.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from panelspark.sources.paths import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id cast to string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
