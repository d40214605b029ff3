"""Test the vectorised text helpers against plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.arrays import RollingHash, mix64
from panelspark.llm.sizing import bounded_sample
from panelspark.llm.words import iter_chunk_slices, split_terms, split_words
from tests.llm.corpus import make_documents_df, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aaab é\t\n\x00\x1c\u00a0", max_size=40), max_size=6
)


def decode_words(words) -> list[str]:
    return [
        words.data[start : start + length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_split(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert decode_words(words) == expected
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hashes_are_order_sensitive():
    first, second, third = "a" * 8, "b" * 8, "c" * 8
    text = f"{first}{second}{third} {first}{third}{second} {second}{first}{third}"
    assert len(set(split_words(pa.array([text])).hashes())) == 3


def test_terms_ignore_case_and_punctuation():
    terms = split_terms(pa.array(["«Élan», X-2 — it’s\u00a0ÜBER。"]))
    assert decode_words(terms) == ["élan", "x", "2", "it", "s", "über"]


def test_rolling_hash_is_position_independent():
    rolling_hash = RollingHash(mix64(np.array([1, 2, 3, 1, 2, 3, 2, 1], np.uint64)))
    hashes = rolling_hash.spans(np.arange(6), 3)
    assert hashes[0] == hashes[3] and len(set(hashes)) == 5


def test_chunks_contain_each_text_once_without_splitting():
    texts = pa.array(["a" * 500, None, "b" * 5000, "", "c" * 500])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 1000)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()


def test_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [f"{i:036d}" for i in range(1000)]).select(
        "text"
    )
    sample = bounded_sample(docs_df, "text", 10_000)
    assert 70 <= len(sample) <= 100
    assert sample == bounded_sample(docs_df.repartition(7), "text", 10_000)
    assert len(bounded_sample(docs_df.union(docs_df), "text", 1_000_000)) == 1000
