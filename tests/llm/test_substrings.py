"""Test substring deduplication against brute force and check that its parse is locally consistent."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm import substrings
from panelspark.llm.arrays import mix64
from panelspark.llm.recompression import window_anchors
from panelspark.llm.substrings import deduplicate_substrings
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df_with_conflicting_columns,
    split_on_whitespace,
)

REPEAT_SPECS = st.lists(
    st.tuples(st.lists(st.integers(1, 5), max_size=4), st.integers(1, 5)), max_size=6
)
PERIODIC_SEQUENCES = REPEAT_SPECS.map(
    lambda specs: [
        symbol for pattern, n_repeats in specs for symbol in pattern * n_repeats
    ]
)


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def get_windows(text):
        words = split_on_whitespace(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    ranked_rows = [(math.inf if row[0] is None else row[0], *row[:2]) for row in rows]
    min_rank_by_window, result = {}, []
    for rank, _, text in ranked_rows:
        for window in get_windows(text):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for rank, doc_id, text in ranked_rows:
        duplicate_starts = (
            start
            for start, window in enumerate(get_windows(text))
            if min_rank_by_window[window] < rank
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_on_whitespace(text))
            if position not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(remaining_words) + len(removed_positions),
                len(removed_positions),
                remaining_words,
            )
        )
    return sorted(result, key=repr)


def collect_dedup_results(deduplicated_df) -> list[tuple]:
    return sorted(
        (
            (*row[:3], split_on_whitespace(row[4]))
            for row in collect_rows(deduplicated_df)
        ),
        key=repr,
    )


@settings(deadline=None, max_examples=1000)
@given(
    PERIODIC_SEQUENCES,
    PERIODIC_SEQUENCES.filter(len),
    PERIODIC_SEQUENCES,
    st.integers(0, 1000),
)
def test_window_anchor_is_independent_of_context(prefix, window, suffix, salt):
    def compute_anchors(words):
        return window_anchors(
            mix64(np.array(words, np.uint64) + np.uint64(salt)), len(window)
        )

    assert (
        compute_anchors(prefix + window + suffix)[len(prefix)]
        == compute_anchors(window)[0]
    )


def test_anchors_are_high_level_symbols_shared_by_adjacent_windows():
    anchors = window_anchors(mix64(np.arange(20_000, dtype=np.uint64)), 50)
    assert np.mean(anchors >> 56) > 10 and len(set(anchors)) < 2000


@pytest.mark.parametrize(("width", "alphabet"), [(1, 3000), (5, 6), (13, 2), (50, 30)])
def test_deduplication_matches_brute_force(spark, width, alphabet):
    rng = random.Random(width)

    def generate_words(count):
        return [f"w{rng.randrange(alphabet)}" for _ in range(count)]

    passages = [generate_words(120), ["w0"] * 120, generate_words(3) * 40]
    rows = []
    for doc_id in rng.sample(range(-100, 1000), 150):
        shared_span = rng.choice(passages)[rng.randrange(60) :][
            : rng.randrange(width * 2 + 1)
        ]
        words = (
            generate_words(rng.randrange(30))
            + shared_span
            + generate_words(rng.randrange(30))
        )
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", "\n", " \t"]) for word in words),
                "",
            )
        )
    expected = brute_force_substring_dedup(rows, width)
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 20
    assert (
        collect_dedup_results(
            deduplicate_substrings(
                make_df_with_conflicting_columns(spark, rows), width, block_bytes=3000
            )
        )
        == expected
    )


def test_removes_duplicate_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c", " x\ty a\nb c  z\n\na b c ", "a b c", "q r s q r s"]
    deduplicated_rows = (
        deduplicate_substrings(make_documents_df(spark, texts), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduplicated_rows] == [
        "a b c",
        " x\ty z\n\n",
        "",
        "q r s q r s",
    ]
    assert [list(map(tuple, row.spans)) for row in deduplicated_rows] == [
        [],
        [(2, 5), (6, 9)],
        [(0, 3)],
        [],
    ]


def test_salted_plan_for_large_corpora_matches_brute_force(
    spark, monkeypatch, odd_rows
):
    monkeypatch.setattr(substrings, "PACKED_BLOCKS", 0)
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [
        (doc_id, text and f"{passage} {text[:3000]}", None)
        for doc_id, text, _ in odd_rows
    ]
    assert collect_dedup_results(
        deduplicate_substrings(
            make_df_with_conflicting_columns(spark, rows), block_bytes=500
        )
    ) == brute_force_substring_dedup(rows, 13)


def test_handles_edge_case_rows(odd_docs, odd_rows):
    assert collect_dedup_results(
        deduplicate_substrings(odd_docs, block_bytes=200_000)
    ) == brute_force_substring_dedup(odd_rows, 13)
