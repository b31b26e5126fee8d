"""Corpus jobs with their production settings. Each job takes a SparkSession and the input data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircheck.llm.decontamination import detect_contamination
from aircheck.llm.embedding_dedup import find_near_duplicate_vectors
from aircheck.llm.extraction.main_text import extract_main_text
from aircheck.llm.jaccard_join import find_jaccard_components
from aircheck.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from aircheck.llm.line_dedup import drop_duplicate_lines
from aircheck.llm.mixing import MixPlan, plan_mix
from aircheck.llm.token_files import read_tokens, with_checksums, write_tokens
from aircheck.llm.url_filter import UrlRule, classify_urls
from aircheck.operators.rows import ensure_min_partitions
from aircheck.sources.inputs import table_path
from aircheck.sources.workspace import new_run_dir

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with at most two passes over any source."""
    return plan_mix(docs, MIX_WEIGHTS, [MIX_BUDGET], max_passes=2)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from language model training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    return train_language_model(docs.filter(~is_held_out()))


def round_trip_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new run directory in the shared workspace, and read them back.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        path,
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)),
        END_ID,
    )
    return read_tokens(docs.sparkSession, path)


def classify_page_urls(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Allow or block each page using the host rules, falling back to the URL blocklist."""
    classified = classify_urls(pages.select("page_id", "url"), blocklist, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "is_listed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    return (
        training_mix(read_corpus_table(spark, data_dir, "documents"))
        .report()
        .drop("budget")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.8 over five-word shingles."""
    return find_jaccard_components(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as token ids, read them back, and return each one's offset, length and checksum."""
    return with_checksums(
        round_trip_tokens(read_corpus_table(spark, data_dir, "documents"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return drop_duplicate_lines(
        ensure_min_partitions(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's vectors into connected components by cosine similarity >= 0.93, keeping one per component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched items."""
    contamination = detect_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on 75% of the documents, and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        ensure_min_partitions(docs.select("doc_id", "text")),
        fit_corpus_language_model(docs),
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
