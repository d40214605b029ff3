"""Toxicity scoring with a recurrent network applied to all overlapping windows of each text.

The network (``toxicity_network``) is trained on a size-limited sample and then broadcast, so
scoring takes a single pass with no shuffle. Scores depend only on the text.

Edge cases: text with no letters or digits, including null text, scores 0. Training excludes rows
with null labels, as well as duplicates and near-duplicates of an earlier text. No rows are filtered
out unless the training data has both toxic and clean examples. Each row is scored independently,
regardless of its id or any duplicates, and other columns pass through unchanged.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, pmod, when, xxhash64

from panelspark.llm import toxicity_network
from panelspark.llm.lsh_forest import LSHForest
from panelspark.llm.sizing import bounded_sample, row_bytes
from panelspark.llm.words import iter_chunk_slices, make_text_udf, text_or_empty
from panelspark.operators.scaling import broadcast_if_small

Scorer = Callable[[Column | str], Column]
THRESHOLD = 0.7


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int = 200_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for labelled documents, up to about ``max_labels`` per class.

    The cap is more than training needs, yet small enough to broadcast the labels and avoid
    shuffling the texts. Duplicate labels are dropped.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    counts = dict(labels.groupBy("toxic").count().collect())
    class_count = when(col("toxic"), counts.get(True, 1)).otherwise(
        counts.get(False, 1)
    )
    sampled_labels = labels.filter(
        pmod(xxhash64("doc_id"), class_count) < max_labels
    ).distinct()
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def train_scorer(
    labelled_df: DataFrame,
    *,
    sample_bytes: int = 16 << 20,
    steps: int = 150,
    seed: int = 0,
    label_column: str = "toxic",
    text_column: str = "text",
) -> Scorer:
    """Train the model and return a column function mapping text to its toxicity probability.

    Training uses at most ``sample_bytes`` of untruncated labelled texts. A quarter of that budget
    is reserved for toxic examples, however rare they are. The model weights take 17 MB.
    """
    text = make_valid_utf8(text_or_empty(text_column)).alias("text")
    examples = labelled_df.select(
        col(label_column).cast("boolean").alias("is_toxic"), text
    )
    class_bytes = dict(
        examples.groupBy("is_toxic").agg(F.sum(row_bytes("text"))).collect()
    )
    sample = pa.concat_tables(
        bounded_sample(
            examples.filter(f"is_toxic = {label}"),
            "text",
            max_bytes,
            class_bytes.get(label, 0),
        )
        for label, max_bytes in (
            (True, sample_bytes // 4),
            (False, sample_bytes * 3 // 4),
        )
    )
    sample = sample.filter(_first_occurrence_mask(sample))
    texts = sample["text"].combine_chunks()
    labels = sample["is_toxic"].to_numpy()
    weights = toxicity_network.train(texts, labels, steps, seed)

    weights_broadcast = labelled_df.sparkSession.sparkContext.broadcast(weights)
    return make_text_udf(
        lambda batch: pa.array(toxicity_network.score(weights_broadcast.value, batch)),
        "double",
    )


def drop_toxic(
    docs: DataFrame,
    scorer: Scorer,
    threshold: float = THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return docs.filter(scorer(text_column) < threshold)


def _first_occurrence_mask(sample: pa.Table) -> np.ndarray:
    """Return a mask of examples that have no earlier near-duplicate with the same label.

    Without deduplication, benign words in a frequently copied toxic text would appear predictive.
    """
    forest = LSHForest(trees=8, depth=2)
    texts = sample["text"].combine_chunks()
    leaves = np.zeros((len(sample), forest.trees), np.int64)
    for rows in iter_chunk_slices(texts):
        leaves[rows] = forest.labels(*forest.shingles(texts[rows])).view(np.uint32)
    is_first = np.ones(len(sample), bool)
    for keys in 2 * leaves.T + sample["is_toxic"].to_numpy():
        is_first &= np.isin(np.arange(len(keys)), np.unique(keys, return_index=True)[1])
    return is_first
