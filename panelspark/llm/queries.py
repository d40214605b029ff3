"""Predefined queries that each apply one operator to a full table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from panelspark.llm import token_records, toxicity, warc
from panelspark.llm.context_tree import train_context_tree_model
from panelspark.llm.decontamination import contamination_report
from panelspark.llm.main_text import with_main_text
from panelspark.llm.mixing import with_repetitions
from panelspark.llm.near_duplicates import similarity_classes
from panelspark.llm.quality import score_quality
from panelspark.llm.scoring import score_texts, train_unigram_model
from panelspark.llm.substrings import deduplicate_substrings
from panelspark.llm.tables import assign_fold, read_table, tokenizer_file
from panelspark.sources.workspace import resolve_output_folder

MIX_OPTIONS = {"weights": (5, 2, 1), "scale": 1.5, "max_epochs": 2}
END_ID = 2


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document covers half of a benchmark item with matches of 4+ terms."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under the context tree and a unigram baseline.

    ASCII letters are lowercased, and 10% of the documents are held out from training.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold(10).eqNullSafe(0)
    )
    is_train = ~col("held_out")
    models = {
        "base": train_unigram_model(docs, is_train),
        "tree": train_context_tree_model(docs, is_train),
    }
    train_tokens = models["base"].table.agg(F.sum("seen")).first()[0] or 0
    return score_texts(docs, models, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        col("base.n_events").alias("n_tokens"),
        "base.n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("base.log10p").alias("base_score"),
        col("tree.log10p").alias("score"),
        col("tree.bits_per_event").alias("bits_per_byte"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's posterior quality, always rejecting very short or repetitive ones."""
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return scored_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("accepted")).alias("kept"),
        "quality",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 1.5x the corpus, capped at two epochs."""
    mix_df = with_repetitions(read_table(spark, data_dir, "documents"), **MIX_OPTIONS)
    n_sampled = (col("size") * col("copies")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a hash of the remainder."""
    deduped_df = deduplicate_substrings(read_table(spark, data_dir, "documents"), 13)
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at 0.8 Jaccard similarity on word 5-grams."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read them back and return their metadata."""
    return round_trip_token_records(
        read_table(spark, data_dir, "documents"), output, tokenizers
    )


def round_trip_token_records(
    docs: DataFrame, output: str | None = None, tokenizers: str | None = None
) -> DataFrame:
    """Write token records and read back each record's token offset, length and checksum."""
    output_dir = resolve_output_folder(docs.sparkSession, output)
    token_records.write_token_records(
        docs, output_dir, tokenizer_file(tokenizers), END_ID
    )
    records = token_records.read_token_records(docs.sparkSession, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    articles = with_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    held_out = assign_fold(3).eqNullSafe(1)
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scorer = toxicity.train_scorer(
        toxicity.labelled_texts(docs, labels.filter(~held_out))
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), scorer("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def page_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    output_dir = resolve_output_folder(spark, output)
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
