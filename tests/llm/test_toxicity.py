"""Test the toxicity network's held-out accuracy. The "toxic" words are invented for these tests."""

import random

import pytest

from panelspark.llm.toxicity import THRESHOLD, drop_toxic, labelled_texts, train_scorer
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df_with_conflicting_columns,
    random_prose,
    random_words,
)

LABELLED_SCHEMA = "text string, toxic int"
TOXIC_STEMS = ["grumbl", "snarfw"]


def make_toxic_text(rng: random.Random, suffixes: list[str]) -> str:
    words = random_words(rng, rng.randrange(5, 300))
    for _ in range(2 + len(words) // 60):
        words.insert(
            rng.randrange(len(words)), rng.choice(TOXIC_STEMS) + rng.choice(suffixes)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def scorer(spark):
    rng = random.Random(13)
    rows = [(make_toxic_text(rng, list("abcdefghijklmnopqrst")), 1) for _ in range(60)]
    rows += [(random_prose(rng, rng.randrange(5, 300)), 0) for _ in range(300)]
    spam = f"{random_prose(rng, 200)} harmless rarity grumbla snarfwb"
    rows += [(f"{spam} {i}", 1) for i in range(100)]
    rows += [(None, 1), ("", 0), ("grumbla " * 50, None)]
    return train_scorer(make_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA))


def score_texts(spark, scorer, texts: list[str]) -> list[float]:
    scored_df = make_documents_df(spark, texts).select("doc_id", scorer("text"))
    return [score for _, score in sorted(scored_df.collect())]


def test_classifies_held_out_texts_with_unseen_word_forms(spark, scorer):
    rng = random.Random(14)
    toxic_scores = score_texts(
        spark, scorer, [make_toxic_text(rng, ["uv", "wx", "YZ!"]) for _ in range(100)]
    )
    clean_scores = score_texts(
        spark, scorer, [random_prose(rng, rng.randrange(5, 3000)) for _ in range(100)]
    )
    assert sum(score >= THRESHOLD for score in toxic_scores) >= 95
    assert max(clean_scores) < THRESHOLD


def test_detects_toxic_passage_anywhere_in_long_text(spark, scorer):
    words = random_words(random.Random(15), 50_000)
    positions = [0, 71, 95, 25_000, 49_999, 50_000]
    texts = [
        " ".join([*words[:position], "grumbla snarfwb grumblc", *words[position:]])
        for position in positions
    ]
    *toxic_scores, clean_score = score_texts(spark, scorer, [*texts, " ".join(words)])
    assert clean_score < THRESHOLD <= min(toxic_scores)


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, scorer):
    assert score_texts(spark, scorer, ["ka harmless rarity lo harmless mi"])[0] < 0.5


def test_label_downsampling_preserves_minority_class(spark):
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(1000)] + [
        (1000, None),
        (None, 1),
        (5000, 1),
    ]
    labels = make_df_with_conflicting_columns(spark, labels, "doc_id bigint, toxic int")
    examples_df = labelled_texts(
        make_documents_df(spark, ["a"] * 1001), labels, max_labels=100
    )
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    assert class_counts == {True: 20, False: pytest.approx(100, abs=30)}


def test_duplicate_labels_do_not_cause_join_fan_out(spark):
    labels_df = make_df_with_conflicting_columns(
        spark, [(0, 1)] * 50, "doc_id bigint, toxic int"
    )
    assert_rows(
        labelled_texts(make_documents_df(spark, ["a"]), labels_df), [("a", True)]
    )


def test_handles_edge_case_rows(odd_docs, scorer):
    for text, score in odd_docs.select("text", scorer("text")).collect():
        assert 0 < score < THRESHOLD if (text or "").strip() else score == 0
    assert_rows(drop_toxic(odd_docs, scorer), collect_rows(odd_docs))


@pytest.mark.parametrize(
    "rows", [[], [("a b", 0)], [("a b", 1), (None, 0)], [("a b", None)]]
)
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, rows):
    scorer = train_scorer(
        make_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA)
    )
    assert drop_toxic(make_documents_df(spark, ["a b", "c", None]), scorer).count() == 3
