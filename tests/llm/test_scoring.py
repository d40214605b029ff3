"""Test context-tree weighting against an exact-arithmetic reference, and the unigram baseline."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from panelspark.llm.context_tree import END, START, train_context_tree_model
from panelspark.llm.scoring import score_texts, train_unigram_model
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df, random_prose, split_on_whitespace


def bit_contexts(text: str, depth: int) -> list[tuple[str, bytes, str]]:
    """Return (prefix within the byte, context bytes in reverse order, bit value) for each bit."""
    data = START * depth + text.encode().lower() + END
    return [
        (
            f"{data[offset]:08b}"[:bit_index],
            data[offset - depth : offset][::-1],
            f"{data[offset]:08b}"[bit_index],
        )
        for offset in range(depth, len(data))
        for bit_index in range(8)
    ]


def weighted_probability(
    observations: list[tuple[bytes, str]], level: int, depth: int
) -> Fraction:
    kt_estimate, counts = Fraction(1), Counter()
    for _, bit in observations:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
    if level == depth:
        return kt_estimate
    children = (
        [obs for obs in observations if obs[0][level] == byte]
        for byte in {obs[0][level] for obs in observations}
    )
    return (
        kt_estimate
        + math.prod(weighted_probability(child, level + 1, depth) for child in children)
    ) / 2


def brute_force_score(text: str, training_texts: list[str], depth: int) -> float:
    """Sum the log10 ratios of each bit's weighted tree probability with and without that bit."""
    training_bits = [
        entry
        for training_text in training_texts
        for entry in bit_contexts(training_text, depth)
    ]
    log10_prob = 0.0
    for prefix, context, bit in bit_contexts(text, depth):
        observations = [entry[1:] for entry in training_bits if entry[0] == prefix]
        log10_prob += math.log10(
            weighted_probability([*observations, (context, bit)], 0, depth)
            / weighted_probability(observations, 0, depth)
        )
    return log10_prob


@pytest.mark.parametrize(("depth", "cache_slots"), [(2, 1009), (4, 7)])
def test_context_tree_scores_match_brute_force(spark, depth, cache_slots):
    training_texts = ["abracadabra Abracadabra", "abc abd abc é", "", "ab" * 70]
    texts = [*training_texts[:2], "cadabra", "zzz ü", ""]
    docs_df = make_documents_df(spark, training_texts + texts)
    model = train_context_tree_model(
        docs_df, col("doc_id") < len(training_texts), depth=depth
    )
    scored_df = score_texts(docs_df, {"tree": model}, cache_slots=cache_slots)
    actual_df = scored_df.filter(col("doc_id") >= len(training_texts)).select(
        "tree.n_events", "tree.log10p"
    )
    expected = [
        (len(text.encode()) + 1, brute_force_score(text, training_texts, depth))
        for text in texts
    ]
    assert_rows(actual_df, expected)


def test_held_out_prose_has_much_lower_cross_entropy_than_noise(spark):
    rng = random.Random(3)
    held_out = random_prose(rng, 300)
    texts = [held_out, "".join(rng.sample(held_out, len(held_out)))]
    docs_df = make_documents_df(
        spark, texts + [random_prose(rng, 2000) for _ in range(40)]
    )
    scored_df = score_texts(
        docs_df, {"tree": train_context_tree_model(docs_df, col("doc_id") > 1)}
    )
    bits_per_byte = dict(scored_df.select("doc_id", "tree.bits_per_event").collect())
    assert bits_per_byte[0] < 2.2 and bits_per_byte[1] > 6


def test_untrained_model_scores_eight_bits_per_byte(odd_docs, odd_rows):
    model = train_context_tree_model(odd_docs, lit(None).cast("boolean"))
    scored_df = score_texts(odd_docs, {"tree": model})
    expected = [(row[0], len((row[1] or "").encode()) + 1, 0, 8.0) for row in odd_rows]
    assert_rows(scored_df.select("doc_id", "tree.*").drop("log10p"), expected)


def test_edge_case_unigram_scores_are_exact_when_cache_overflows(odd_docs, odd_rows):
    tokenized_docs = [
        [word.encode().lower() for word in split_on_whitespace(row[1])] + [None]
        for row in odd_rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(odd_rows, tokenized_docs)
        if (row[0] or 9) < 6
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            row[0],
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for row, tokens in zip(odd_rows, tokenized_docs)
    ]
    scored_df = score_texts(
        odd_docs,
        {"row": train_unigram_model(odd_docs, col("doc_id") < 6)},
        cache_slots=31,
    )
    assert_rows(
        scored_df.select("doc_id", "row.n_events", "row.n_known", "row.log10p"),
        expected,
    )


def test_rejects_model_built_on_different_corpus(spark):
    model = train_unigram_model(make_documents_df(spark, ["a b"]), lit(True))
    with pytest.raises(Exception, match="built on other texts"):
        score_texts(make_documents_df(spark, ["a c"]), {"base": model}).collect()
