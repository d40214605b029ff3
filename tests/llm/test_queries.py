"""Test the built-in queries and the pipeline on realistic tables against brute-force references."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelspark.llm import queries
from panelspark.llm.tables import read_table, tokenizer_file
from tests.compare import assert_rows, collect_rows, read_table_rows
from tests.llm import test_near_duplicates, test_quality, test_substrings, test_warc
from tests.llm.corpus import make_df_with_conflicting_columns, split_on_whitespace


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_table_rows(sample_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {label["doc_id"]: label for label in read_table_rows(sample_dir, "labels")}


@pytest.fixture(scope="module")
def leaked(sample_dir, texts):
    benchmark_items = [
        " ".join(item["text"].split())
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in " ".join(text.split()) for item in benchmark_items)
    }


def expected_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def token_rows(docs: list[tuple[int, str]]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = []
    offset = 0
    for doc_id, text in sorted(docs):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        rows.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    return rows


def test_benchmark_leaks(spark, sample_dir, leaked):
    flagged_rows = (
        queries.benchmark_leaks(spark, sample_dir).where("contaminated").collect()
    )
    assert leaked <= {row.doc_id for row in flagged_rows} and len(
        flagged_rows
    ) <= 1.2 * len(leaked)


def test_context_tree_scores(spark, sample_dir, texts):
    tokens_by_doc = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if expected_fold(doc_id, 10)
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        probabilities = (
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in tokens
        )
        token_stats = len(tokens), sum(token in counts for token in tokens), total
        expected.append(
            (
                doc_id,
                not expected_fold(doc_id, 10),
                *token_stats,
                sum(map(math.log10, probabilities)),
            )
        )
    scores_df = queries.context_tree_scores(spark, sample_dir)
    assert_rows(scores_df.drop("score", "bits_per_byte"), expected)
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert held_out_pdf.score.max() < 0 and held_out_pdf.bits_per_byte.median() < 2.5


def test_quality_verdicts(spark, sample_dir, texts, labels):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    signals = [test_quality.brute_force_signals(*doc) for doc in texts.items()]
    expected = [(*row, row[1] < 10 or row[5] > row[1] / 5) for row in signals]
    assert_rows(
        quality_df.select(*test_quality.SIGNAL_COLUMNS, "base_failed"), expected
    )
    eval_rows = [
        row
        for row in quality_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept == labels[row.doc_id]["quality"] for row in eval_rows]) > 0.97
    )


def test_source_mix(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    totals_pdf = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert totals_pdf.target.sum() == pytest.approx(1.5 * totals_pdf["size"].sum())
    assert list(totals_pdf.taken) == pytest.approx(list(totals_pdf.target), rel=0.01)
    assert all(mix_pdf.taken <= 2 * mix_pdf["size"])


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (*doc_stats, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *doc_stats, remaining_words in test_substrings.brute_force_substring_dedup(
            list(texts.items()), 13
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_jaccard_classes(spark, sample_dir, texts):
    expected, _ = test_near_duplicates.brute_force_near_duplicates(list(texts.items()))
    assert_rows(queries.jaccard_classes(spark, sample_dir), expected)


def test_token_files(spark, sample_dir, texts):
    assert_rows(queries.token_files(spark, sample_dir), token_rows(list(texts.items())))


def test_page_articles(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_articles(spark, sample_dir), expected)


def test_toxicity_scores(spark, sample_dir, texts, labels):
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in scored_rows} == {
        doc_id: expected_fold(doc_id, 3) == 1 for doc_id in texts
    }
    eval_rows = (row for row in scored_rows if row.held_out and row.doc_id in labels)
    confusion_matrix = Counter(
        (labels[row.doc_id]["toxic"], row.predicted) for row in eval_rows
    )
    assert confusion_matrix[1, 1] >= 4 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_page_archives(spark, sample_dir):
    pages = [tuple(page.values()) for page in read_table_rows(sample_dir, "pages")]
    records_df = queries.page_archives(spark, sample_dir).select(test_warc.COLUMNS[:-1])
    assert_rows(
        records_df, [record[:-1] for record in test_warc.expected_records(pages)]
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, tmp_path, labels, leaked
):
    docs_df = original_df = read_table(spark, sample_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == original_df.dtypes
        stage_outputs.append(collect_rows(docs_df.select("doc_id", "text")))
    non_toxic, deduplicated, decontaminated, mixed = stage_outputs

    accepted = dict(non_toxic)
    assert (
        np.mean(
            [
                (doc_id not in accepted) == label["toxic"]
                for doc_id, label in labels.items()
            ]
        )
        > 0.97
    )
    assert sorted(deduplicated) == sorted(
        test_near_duplicates.brute_force_near_duplicates(non_toxic)[1]
    )
    assert not leaked & set(dict(decontaminated)) and len(decontaminated) >= len(
        deduplicated
    ) - 1.2 * len(leaked)
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(split_on_whitespace(text)) for _, text in rows)
        for rows in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.005)
    assert_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir), token_rows(mixed)
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path, odd_docs, odd_rows):
    tables = {
        "documents": odd_docs,
        "labels": make_df_with_conflicting_columns(
            spark, [(4, 0), (4, None), (None, 1)], "doc_id bigint, toxic int"
        ),
        "benchmark": make_df_with_conflicting_columns(
            spark, [(None, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    records = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    end_offsets = np.cumsum([row.n_tokens for row in records]).tolist()
    assert [row.start + row.n_tokens for row in records] == end_offsets
    # The empty and whitespace-only texts are treated as duplicates of the null text.
    assert bool(records) == bool(odd_rows) and not {2, 3} & {
        row.doc_id for row in records
    }
