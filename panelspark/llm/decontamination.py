"""Benchmark decontamination by greedy string tiling (Wise, 1993).

A *tile* is a run of at least ``min_match`` terms that a document shares with a benchmark item.
Tiles are selected longest first and never overlap in either sequence. An item has leaked into a
document if tiles cover enough of it, in any order. Case and punctuation are ignored.

The corpus is scanned once. A fixed-size, single-hash Bloom filter selects the document spans that
may occur in the benchmark, and only those are joined and tiled.

Edge cases: null or empty texts, and items with fewer than ``min_match`` terms, match nothing.
Documents and items are keyed by id (which may be null) and text, so duplicates share one result.
Ties between equally long matches are broken by earliest position in the item, then in the document.
If either table is empty, no leaks are reported. Only the id and text columns are read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from panelspark.llm.arrays import (
    RollingHash,
    to_list_array,
    mix64,
    bounds_to_segment_ids,
)
from panelspark.llm.words import split_terms, make_text_udf
from panelspark.operators.scaling import broadcast_if_small
from panelspark.sources.workspace import materialize

_FILTER_BITS = 27
_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document-item pairs whose tiles cover at least ``min_coverage`` of the item.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``text_hash``,
    ``item_id``, ``coverage`` and ``tiles``, whose start positions are zero-based term offsets.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    items_df = _hash_benchmark_items(benchmark, min_match)
    seeds_df = items_df.select(
        "item",
        size("terms").alias("n_terms"),
        posexplode("seeds").alias("start", "seed"),
    )
    keyed_df = docs_df.select(
        _row_key(id_column, text_column).alias("doc"), col(text_column)
    )
    candidates_df = _find_candidate_docs(
        keyed_df.toDF("doc", "text"), _build_seed_filter(seeds_df), min_match
    )

    matches_df = candidates_df.select("doc", explode("seeds").alias("seed"))
    matches_df = matches_df.join(broadcast_if_small(seeds_df), "seed")
    pairs_df = matches_df.groupBy("doc", "item", "n_terms").agg(
        collect_set("start").alias("starts")
    )
    # Prune pairs early: the coverage of all matching seeds is an upper bound on tile coverage.
    seed_positions = flatten(
        transform("starts", lambda start: F.sequence(start, start + (min_match - 1)))
    )
    pairs_df = pairs_df.filter(
        size(array_distinct(seed_positions)) / col("n_terms") >= min_coverage
    )

    pairs_df = pairs_df.join(items_df.drop("seeds"), "item").join(
        candidates_df.drop("seeds"), "doc"
    )
    tiled_df = pairs_df.withColumn(
        "tiles", _make_tiling_udf(min_match)("terms", "stretches", "positions")
    )
    covered_count = aggregate("tiles", lit(0), lambda total, tile: total + tile.length)
    coverage = (covered_count / col("n_terms")).alias("coverage")
    leaks_df = tiled_df.select("doc.*", "item.item_id", coverage, "tiles")
    return leaks_df.filter(col("coverage") >= min_coverage)


def contamination_report(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Return each row's ``contaminated`` flag, leaked item count and highest-coverage match."""
    leaks_df = find_leaks(
        docs_df, benchmark, id_column=id_column, text_column=text_column, **options
    )
    sort_key = struct(
        -col("coverage"), "item_id", "coverage", size("tiles").alias("n_tiles")
    )
    top_matches_df = leaks_df.groupBy(struct("doc_id", "text_hash").alias("doc")).agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    report_df = docs_df.select(_row_key(id_column, text_column).alias("doc")).join(
        top_matches_df, "doc", "left"
    )
    return report_df.select(
        "doc.doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("best.n_tiles", lit(0)).alias("n_tiles"),
        "best.item_id",
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows contaminated by any benchmark item, preserving all columns."""
    leaks_df = find_leaks(
        docs_df, benchmark, id_column=id_column, text_column=text_column, **options
    )
    contaminated_keys_df = broadcast_if_small(
        leaks_df.select(struct("doc_id", "text_hash").alias("doc"))
    )
    keyed_df = docs_df.select(
        struct("*").alias("row"), _row_key(id_column, text_column).alias("doc")
    )
    return keyed_df.join(contaminated_keys_df, "doc", "left_anti").select("row.*")


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two term hash sequences as ``(item_start, doc_start, length)`` tuples.

    Each iteration uses binary search to find the longest unmarked windows that share a Karp-Rabin
    hash, then marks the matches of that length. Matching pairs are never enumerated, so repetitive
    texts cost no more than others.
    """
    sequences = _TilingSequence(item), _TilingSequence(doc)

    def has_common_window(length: int) -> bool:
        return np.isin(
            sequences[1].unmarked(length)[1], sequences[0].unmarked(length)[1]
        ).any()

    tiles, max_length = [], min(len(item), len(doc))
    while max_length >= min_match and has_common_window(min_match):
        length = max_length if has_common_window(max_length) else min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if has_common_window(mid) else (length, mid - 1)
            )
        tiles += _mark_matches(*sequences, length)
        max_length = length - 1
    return tiles


class _TilingSequence:
    """A sequence of term hashes that tracks which terms are already covered by tiles."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.marked = np.zeros(len(terms), bool)
        self._rolling = RollingHash(terms)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows with no marked terms."""
        marked_cumsum = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._rolling.spans(starts, length)


def _mark_matches(
    item: _TilingSequence, doc: _TilingSequence, length: int
) -> Iterator[tuple[int, int, int]]:
    item_starts, item_hashes = item.unmarked(length)
    doc_starts, doc_hashes = doc.unmarked(length)
    doc_starts_by_hash = {
        window_hash: iter(doc_starts[doc_hashes == window_hash].tolist())
        for window_hash in np.intersect1d(item_hashes, doc_hashes)
    }
    for item_start, window_hash in zip(item_starts.tolist(), item_hashes):
        item_span = slice(item_start, item_start + length)
        if window_hash not in doc_starts_by_hash or item.marked[item_span].any():
            continue
        for doc_start in doc_starts_by_hash[window_hash]:
            doc_span = slice(doc_start, doc_start + length)
            if not doc.marked[doc_span].any() and np.array_equal(
                item.terms[item_span], doc.terms[doc_span]
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                yield item_start, doc_start, length
                break


def _row_key(id_column: str, text_column: str, id_alias: str = "doc_id") -> Column:
    return struct(
        col(id_column).alias(id_alias), xxhash64(text_column).alias("text_hash")
    )


def _hash_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate items and compute their term hashes (``terms``) and n-gram hashes (``seeds``)."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        terms, (starts, bounds) = words.hashes(), words.windows(min_match)
        seeds = mix64(RollingHash(terms).spans(starts, min_match))
        arrays = [to_list_array(terms, words.bounds), to_list_array(seeds, bounds)]
        return pa.StructArray.from_arrays(arrays, ["terms", "seeds"])

    hashes = make_text_udf(hash_texts, "terms array<bigint>, seeds array<bigint>")(
        "text"
    )
    items_df = benchmark.select(
        _row_key("item_id", "text", "item_id").alias("item"), "text"
    )
    items_df = items_df.dropDuplicates(["item"]).select("item", hashes.alias("parts"))
    return materialize(items_df.select("item", "parts.*"))


def _build_seed_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a 16 MB Bloom filter with one bit set per seed. False positives only affect runtime."""
    bit_index = shiftrightunsigned("seed", 64 - _FILTER_BITS)
    bits_df = seeds_df.select(
        shiftright(bit_index, 6).alias("cell"),
        (bit_index % 64).cast("int").alias("bit"),
    )
    bitmasks = (
        bits_df.groupBy("cell")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bitset[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitset


def _find_candidate_docs(
    docs_df: DataFrame, seed_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return documents with ``seeds`` that pass the filter, keeping only the terms those cover.

    ``stretches`` holds the term hashes, with a non-matching sentinel of 0 for each gap.
    ``positions`` holds their offsets in the original document.
    """
    seed_filter_bc = docs_df.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_candidate_spans(texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        terms, (starts, _) = words.hashes(), words.windows(min_match)
        seeds = mix64(RollingHash(terms).spans(starts, min_match))
        bit_index = (seeds >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
        hit_indices = np.flatnonzero(
            seed_filter_bc.value[bit_index >> 6] >> (bit_index & 63) & 1
        )
        starts = starts[hit_indices]
        seeds = seeds[hit_indices]

        is_covered = np.zeros(len(terms), bool)
        for offset in range(min_match):
            is_covered[starts + offset] = True
        term_indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
        bounds = np.searchsorted(term_indices, words.bounds)
        positions = (term_indices - words.bounds[bounds_to_segment_ids(bounds)]).astype(
            np.int32
        )
        arrays = [
            to_list_array(seeds, np.searchsorted(starts, words.bounds)),
            to_list_array(terms[term_indices] * is_covered[term_indices], bounds),
            to_list_array(positions, bounds),
        ]
        return pa.StructArray.from_arrays(arrays, ["seeds", "stretches", "positions"])

    schema = "seeds array<bigint>, stretches array<bigint>, positions array<int>"
    candidates_df = docs_df.select(
        "doc", make_text_udf(extract_candidate_spans, schema)("text").alias("parts")
    )
    candidates_df = candidates_df.select("doc", "parts.*").filter(size("seeds") > 0)
    candidates_df = candidates_df.withColumn("seeds", array_distinct("seeds"))
    return materialize(candidates_df.dropDuplicates(["doc"]))


def _make_tiling_udf(min_match: int):
    """Create a UDF that tiles an item's terms against a candidate's spans and their positions."""

    def compute_tiles(
        items: pa.Array, doc_spans: pa.Array, positions: pa.Array
    ) -> pa.Array:
        results = []
        for item, doc, doc_positions in zip(items, doc_spans, positions):
            terms = (
                sequence.values.to_numpy().view(np.uint64) for sequence in (item, doc)
            )
            tiles = greedy_tiles(*terms, min_match)
            results.append(
                [
                    (item_start, doc_positions[offset].as_py(), length)
                    for item_start, offset, length in tiles
                ]
            )
        fields = [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
        return pa.array(results, pa.list_(pa.struct(fields)))

    return arrow_udf(compute_tiles, _TILES_SCHEMA).asNondeterministic()
