"""Test the similarity join against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm.lsh_forest import LSHForest
from panelspark.llm.near_duplicates import drop_near_duplicates, similarity_classes
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df_with_conflicting_columns,
    random_words,
    split_on_whitespace,
)


def brute_force_near_duplicates(
    rows: list[tuple], threshold: float = 0.8
) -> tuple[list[tuple], list[tuple]]:
    """Return each row's (ID, cluster ID, link count) and the lowest-ID row of each cluster."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in (split_on_whitespace(row[1]) for row in rows)
    ]
    roots, link_counts = list(range(len(rows))), [0] * len(rows)
    for i, j in itertools.combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if (
            intersection_size
            / (len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size)
            >= threshold
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    clusters = [
        (row[0], rows[root][0], n_links)
        for row, root, n_links in zip(rows, roots, link_counts)
    ]
    return clusters, [rows[root] for root in set(roots)]


@pytest.fixture(scope="module")
def related_rows():
    """Build a large loose cluster, an edit chain, exact duplicates, a shared passage and unrelated texts."""
    rng = random.Random(10)

    def replace_random_words(words, n_edits):
        words = list(words)
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = f"edit{rng.random()}"
        return words

    base, passage, chain = (random_words(rng, 150) for _ in range(3))
    texts = [replace_random_words(base, rng.randrange(1, 6)) for _ in range(120)]
    texts += [chain := replace_random_words(chain, 2) for _ in range(40)]
    texts += [passage + random_words(rng, rng.randrange(10, 150)) for _ in range(60)]
    texts += [random_words(rng, rng.randrange(1, 50)) for _ in range(40)]
    texts += rng.choices(texts, k=30) + [texts[0]] * 50
    return [
        (doc_id, " ".join(words), "")
        for doc_id, words in zip(rng.sample(range(999), 999), texts)
    ]


@pytest.mark.parametrize("block_nodes", [1024, 8])
def test_clusters_and_link_counts_match_brute_force(spark, related_rows, block_nodes):
    docs_df, (clusters, representatives) = make_df_with_conflicting_columns(
        spark, related_rows
    ), brute_force_near_duplicates(related_rows)
    assert_rows(similarity_classes(docs_df, block_nodes=block_nodes), clusters)
    deduplicated_df = drop_near_duplicates(docs_df, block_nodes=block_nodes)
    assert_rows(deduplicated_df.select("doc_id", "text", "source"), representatives)


def test_similarity_threshold_is_inclusive(spark):
    # The first pair shares 8 of 10 shingles; the second shares 7 of 9.
    texts = [" ".join(letters) for letters in ("abcdefghijklmn", "abcdefghijkl")]
    texts += [" ".join(letters) for letters in ("ABCDEFGHIJKLM", "ABCDEFGHIJK")]
    clusters_df = similarity_classes(make_documents_df(spark, texts))
    assert_rows(clusters_df, [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)])


@pytest.mark.parametrize(("target", "shortest"), [(0.5, 8), (0.9, 3), (0.99, 1)])
def test_shortens_prefixes_to_reach_target_recall(target, shortest):
    forest = LSHForest(target_recall=target, trees=4)
    assert forest.prefix_lengths()[-1] == shortest
    texts = [
        " ".join(f"{pair_id}-{position}" for position in range(size))
        for size in (104, 84)
        for pair_id in range(600)
    ]
    labels = forest.labels(*forest.shingles(pa.array(texts)))
    candidate_matrix = forest.candidates(labels, np.arange(600), np.arange(600, 1200))
    assert candidate_matrix.diagonal().mean() == pytest.approx(
        forest.recall(shortest), abs=0.05
    )
    assert candidate_matrix.sum() - candidate_matrix.trace() < 60


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=1).prefix_lengths()


def test_handles_edge_case_rows(odd_docs, odd_rows):
    clusters, representatives = brute_force_near_duplicates(odd_rows)
    assert_rows(similarity_classes(odd_docs), clusters)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.filter("doc = 'extra'").select("doc_id", "text", "source"),
        representatives,
    )
