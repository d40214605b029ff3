"""Tests for greedy string tiling against a brute-force reference and injected benchmark leaks."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.arrays import mix64
from panelspark.llm.decontamination import (
    contamination_report,
    decontaminate,
    find_leaks,
    greedy_tiles,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df_with_conflicting_columns,
    random_prose,
    random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(1, 3), max_size=30)


def brute_force_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i, j in ((i, j) for i in range(len(item)) for j in range(len(doc))):
            n = 0
            while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]:
                n += 1
            best = (i, j, n) if n > best[2] else best
        i, j, n = best
        if n < min_match:
            return tiles
        tiles.append(best)
        item[i : i + n], doc[j : j + n] = ["item mark"] * n, ["doc mark"] * n


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_matches_brute_force(item, doc, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
    assert greedy_tiles(*hashed, min_match) == brute_force_tiles(item, doc, min_match)


def test_find_leaks_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(60))) for _ in range(40)]
    items = [
        (n, " ".join(rng.choices("abcde", k=rng.randrange(1, 16)))) for n in range(12)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in items:
            tiles = brute_force_tiles(item.split(), text.split(), 3)
            if (coverage := sum(tile[2] for tile in tiles) / len(item.split())) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    leaks = find_leaks(
        make_documents_df(spark, texts),
        make_df_with_conflicting_columns(spark, items, ITEMS_SCHEMA),
        min_match=3,
    ).collect()
    actual = [
        (row.doc_id, row.item_id, row.coverage, list(map(tuple, row.tiles)))
        for row in leaks
    ]
    assert len(expected) > 20 and sorted(actual) == expected


def test_flags_reordered_and_reformatted_items_but_not_short_quotes(spark):
    rng = random.Random(2)
    words = random_words(rng, 40)
    chunks = [" ".join(words[i : i + 5]) for i in range(0, 40, 5)]
    texts = [
        f"{random_prose(rng, 30_000)} {' '.join(words)}",
        " 0 ".join(reversed(chunks)),
        ", ".join(words).upper(),
        " 0 ".join(chunks[:4]),
        " 0 ".join(chunks[:3] * 10),
        random_prose(rng, 500),
    ]
    report = contamination_report(
        make_documents_df(spark, texts),
        make_df_with_conflicting_columns(spark, [(9, " ".join(words))], ITEMS_SCHEMA),
    )
    assert_rows(
        report,
        [
            (0, True, 1.0, 1, 1, 9),
            (1, True, 1.0, 1, 8, 9),
            (2, True, 1.0, 1, 1, 9),
            (3, True, 0.5, 1, 4, 9),
            (4, False, 0.0, 0, 0, None),
            (5, False, 0.0, 0, 0, None),
        ],
    )


def test_tiles_single_repeated_word_without_enumerating_matches():
    word_hash = mix64(np.ones(1, np.uint64))
    assert greedy_tiles(
        np.repeat(word_hash, 500), np.repeat(word_hash, 1_000_000), 4
    ) == [(0, 0, 500)]


def test_handles_edge_case_rows(spark, odd_docs, odd_rows):
    item = random_prose(random.Random(7), 60)
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "one")]
    benchmark = make_df_with_conflicting_columns(spark, items, ITEMS_SCHEMA)
    leak_flags = [bool(re.search(re.escape(item), row[1] or "")) for row in odd_rows]
    report = contamination_report(odd_docs, benchmark).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows(
        report, [(row[0], flag, 2 * flag) for row, flag in zip(odd_rows, leak_flags)]
    )
    clean_rows = [row for row in collect_rows(odd_docs) if item not in (row[1] or "")]
    assert_rows(decontaminate(odd_docs, benchmark), clean_rows)


def test_empty_benchmark_removes_no_documents(spark):
    docs = make_documents_df(spark, ["a b c d e"])
    assert (
        decontaminate(
            docs, make_df_with_conflicting_columns(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="min_coverage"):
        find_leaks(docs, docs, min_coverage=0)
