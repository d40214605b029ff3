"""Score texts with language models stored as arbitrarily large tables.

A model represents a text as a sequence of *events*, each identified by a 64-bit key, and its table
stores the log10 probability of every event in the corpus. The most frequent events are broadcast in
a fixed-size cache. Cache misses are resolved with a join, so every lookup is exact.

Edge cases: null text is treated as empty and has only an end-of-text event. Rows are counted and
scored independently, including duplicates and regardless of id. Rows where ``train_filter`` is null
are excluded from training. Empty input produces an empty result. Only the text column and the
``keep`` columns are read.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
)

from panelspark.llm.arrays import to_list_array, segment_sums
from panelspark.llm.sizing import limit_arrow_batch_size
from panelspark.llm.words import (
    iter_chunk_slices,
    split_words,
    make_text_udf,
    text_or_empty,
)
from panelspark.sources.workspace import materialize

EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# A prime number of slots. At 17 bytes per slot, each model's cache uses 27 MB.
CACHE_SLOTS = 1_572_869
_COUNT_CHUNK_BYTES = 2 << 20
_END_OF_TEXT = 0


class Model(NamedTuple):
    """A language model backed by a DataFrame.

    ``events`` maps texts to event keys and per-text offsets. ``table`` has one row per ``key``,
    with its corpus count (``uses``), training count (``seen``) and log probability (``log10p``).
    """

    events: EventExtractor
    table: DataFrame


def count_events(
    docs: DataFrame,
    extract_events: EventExtractor,
    train_filter: Column,
    text_column: str,
) -> DataFrame:
    """Count each event ``key`` in the full corpus (``uses``) and the training set (``seen``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _COUNT_CHUNK_BYTES):
                texts, is_train = batch[chunk].columns
                for weight, mask in ((1, is_train), (0, pc.invert(is_train))):
                    keys, n_total = pc.value_counts(
                        extract_events(texts.filter(mask))[0]
                    ).flatten()
                    n_train = pc.multiply(n_total, weight)
                    yield pa.record_batch(
                        {"key": keys, "uses": n_total, "seen": n_train}
                    )

    limit_arrow_batch_size(docs.sparkSession)
    text = make_valid_utf8(text_or_empty(text_column)).alias("text")
    texts = docs.select(text, coalesce(train_filter, lit(False)).alias("learnt"))
    counts = texts.mapInArrow(
        count_batches, "key bigint, uses bigint, seen bigint"
    ).groupBy("key")
    return materialize(
        counts.agg(F.sum("uses").alias("uses"), F.sum("seen").alias("seen"))
    )


def train_unigram_model(
    docs: DataFrame,
    train_filter: Column,
    *,
    smoothing: float = 0.1,
    fold_case: bool = True,
    text_column: str = "text",
) -> Model:
    """Train a unigram model over words and an end-of-text token, with additive smoothing.

    Out-of-vocabulary words share one extra vocabulary entry. Words are identified by 64-bit hashes.
    If ``fold_case`` is set, ASCII letters are lowercased.
    """

    def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(pc.ascii_lower(texts) if fold_case else texts)
        keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
        return keys, words.bounds + np.arange(len(words.bounds))

    counts = count_events(docs, extract_events, train_filter, text_column)
    n_tokens, vocab_size = counts.agg(F.sum("seen"), count_if(col("seen") > 0)).first()
    prob = (col("seen") + smoothing) / ((n_tokens or 0) + smoothing * (vocab_size + 1))
    return Model(extract_events, counts.withColumn("log10p", log10(prob)))


def score_texts(
    docs: DataFrame,
    models: Mapping[str, Model],
    *,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    cache_slots: int = CACHE_SLOTS,
) -> DataFrame:
    """Score each text, returning the ``keep`` columns and a metrics struct named after each model.

    The struct fields are ``n_events``, ``n_known`` (events seen in training), ``log10p`` and
    ``bits_per_event``. The texts must come from the corpus the models were built on, as either
    training or held-out rows.
    """
    lookups = [
        _make_cached_sum_udf(model, cache_slots)(text_column)
        for model in models.values()
    ]
    partials = [lookup.alias(f"part_{i}") for i, lookup in enumerate(lookups)]
    row_id = monotonically_increasing_id().alias("row")
    scored_df = base_df = materialize(
        docs.select(row_id, struct(*keep).alias("kept"), *partials)
    )

    metric_cols = []
    for i, (name, model) in enumerate(models.items()):
        cached = col(f"part_{i}")
        uncached = col(f"rest_{i}")
        misses_df = base_df.select("row", explode(cached.missed).alias("key"))
        log_prob = coalesce(
            "log10p", raise_error(f"the model {name} was built on other texts")
        )
        n_known = count_if(col("seen") > 0).alias("n_known")
        sums = struct(n_known, F.sum(log_prob).alias("log10p")).alias(f"rest_{i}")
        miss_sums_df = (
            misses_df.join(model.table, "key", "left").groupBy("row").agg(sums)
        )
        scored_df = scored_df.join(miss_sums_df, "row", "left")

        log10p = cached.log10p + coalesce(uncached.log10p, lit(0.0))
        metrics = struct(
            cached.n_events.alias("n_events"),
            (cached.n_known + coalesce(uncached.n_known, lit(0))).alias("n_known"),
            log10p.alias("log10p"),
            (-log10p / log10(lit(2)) / cached.n_events).alias("bits_per_event"),
        )
        metric_cols.append(metrics.alias(name))
    return scored_df.select("kept.*", *metric_cols)


def _make_cached_sum_udf(model: Model, n_slots: int) -> Callable[[str], Column]:
    """Build a UDF that aggregates a text's cache hits and lists the uncached keys in ``missed``.

    The cache is direct-mapped: each slot holds the most frequent key that maps to it.
    """
    entry = struct("uses", "key", "log10p", (col("seen") > 0).alias("known"))
    hot_keys = model.table.groupBy(pmod("key", lit(n_slots))).agg(
        F.max(entry).alias("entry")
    )
    hot_keys = hot_keys.select("entry.key", "entry.log10p", "entry.known").toArrow()
    # Empty slots hold a key that maps to a different slot, so lookups never match them.
    cache = np.arange(1, n_slots + 1), np.zeros(n_slots), np.zeros(n_slots, bool)
    for cache_array, column in zip(cache, hot_keys.columns):
        cache_array[hot_keys["key"].to_numpy() % n_slots] = column.to_numpy()
    broadcast_cache = model.table.sparkSession.sparkContext.broadcast(cache)
    extract_events = model.events

    def sum_cached_events(texts: pa.Array) -> pa.Array:
        cached_keys, log10p, is_known = broadcast_cache.value
        keys, offsets = extract_events(texts)
        slots = keys % n_slots
        is_hit = cached_keys.take(slots) == keys
        miss_indices = np.flatnonzero(~is_hit)
        columns = {
            "n_events": np.diff(offsets),
            "n_known": segment_sums(is_known.take(slots) & is_hit, offsets),
            "log10p": segment_sums(log10p.take(slots) * is_hit, offsets, np.float64),
            "missed": to_list_array(
                keys[miss_indices], np.searchsorted(miss_indices, offsets)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_events bigint, n_known bigint, log10p double, missed array<bigint>"
    return make_text_udf(sum_cached_events, schema)
