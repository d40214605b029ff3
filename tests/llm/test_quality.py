"""Test quality signals against brute force and the label model on votes of known accuracy."""

import random
from collections import Counter

import pytest

from panelspark.llm.quality import (
    BAD,
    GOOD,
    RULES,
    fit_label_model,
    score_quality,
    text_signals,
)
from tests.compare import assert_rows, physical_plan
from tests.llm.corpus import make_documents_df, random_prose, split_on_whitespace

SIGNAL_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_signals(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    word_stats = len(words), sum(map(len, words))
    return (
        doc_id,
        *word_stats,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "é#|\t",
        "😀\r\n",
        "<\u00a0>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)]
    expected = [brute_force_signals(*row) for row in enumerate(texts)]
    assert_rows(
        text_signals(make_documents_df(spark, texts)).select(SIGNAL_COLUMNS), expected
    )


def test_remaining_signals_match_hand_computed_values(spark):
    signals_df = text_signals(
        make_documents_df(spark, ["Él said: it's 42.\n\nBUY!! now | now"])
    )
    assert signals_df.drop(*SIGNAL_COLUMNS).first().asDict() == {
        "n_distinct_words": 7,
        "n_letters": 18,
        "n_capitals": 4,
        "n_lettered_words": 6,
        "n_plain_words": 5,
        "n_lines": 2,
        "n_ended_lines": 1,
    }


def test_signals_require_no_python_udfs_or_shuffle(spark):
    plan = physical_plan(text_signals(make_documents_df(spark, ["a"])))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(5)
    good_accuracies = [0.95, 0.9, 0.7, 0.6, 0.85]
    bad_accuracies = [0.9, 0.6, 0.8, 0.55, 0.75]
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.7 else (BAD, bad_accuracies)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    good_class, bad_class = fit_label_model(
        list(pattern_counts.items()), ["junk"] * 5
    ).values()
    assert good_class.share == pytest.approx(0.7, abs=0.02)
    assert [1 - failure_rate for failure_rate in good_class.alarms] == pytest.approx(
        good_accuracies, abs=0.02
    )
    assert bad_class.alarms == pytest.approx(bad_accuracies, abs=0.03)


def test_rejects_low_quality_documents_but_tolerates_one_failed_rule(spark):
    rng = random.Random(6)
    clean_texts = [random_prose(rng, rng.randrange(20, 300)) for _ in range(150)]
    unterminated_texts = [
        text.replace(".\n", "\n").rstrip(".") for text in clean_texts[:15]
    ]
    # Corrupt clean texts to simulate navigation menus, all-caps text and spam.
    corruptions = [" | ".join, lambda words: "!! ".join(words).upper(), "$$$ ".join]
    low_quality_texts = [
        corrupt(split_on_whitespace(text.replace(".", "")))
        for corrupt in corruptions
        for text in clean_texts[:10]
    ]
    low_quality_texts += [f"{text.splitlines()[0]}\n" * 30 for text in clean_texts[:40]]
    scored_rows = (
        score_quality(
            make_documents_df(
                spark, clean_texts + unterminated_texts + low_quality_texts
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.accepted for row in scored_rows] == [True] * 165 + [False] * 70
    assert all(row.failed_rules == ["line_ends"] for row in scored_rows[150:165])


def test_accepts_all_documents_in_clean_corpus(spark):
    rng = random.Random(8)
    docs_df = make_documents_df(
        spark, [random_prose(rng, rng.choice([12, 30, 900])) for _ in range(200)]
    )
    assert score_quality(docs_df).where("accepted").count() == 200


def test_handles_edge_case_rows(odd_docs, odd_rows):
    scored_df = score_quality(odd_docs).where(
        "quality BETWEEN 0 AND 1 AND accepted IS NOT NULL"
    )
    assert_rows(
        scored_df.select(SIGNAL_COLUMNS),
        [brute_force_signals(*row[:2]) for row in odd_rows],
    )


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        score_quality(
            make_documents_df(spark, []), {str(i): RULES["length"] for i in range(13)}
        )
