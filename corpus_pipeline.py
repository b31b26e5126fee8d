"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's full output and the input table directory. All stages except
the last return unmodified rows of ``documents``. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from aircheck.llm.decontamination import drop_contaminated
from aircheck.llm.frames import scratch_tables
from aircheck.llm.jaccard_join import drop_near_duplicates
from aircheck.llm.language_id import filter_by_language_score
from aircheck.llm.queries import (
    MIX_BUDGET,
    fit_corpus_language_model,
    round_trip_tokens,
    read_corpus_table,
    training_mix,
)
from aircheck.operators.rows import ensure_min_partitions


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or have no language covering half of their words."""
    return filter_by_language_score(
        ensure_min_partitions(docs), fit_corpus_language_model(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Identical rows are kept once."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times under its original ID."""
    return training_mix(docs).apply(docs, MIX_BUDGET)


def export_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and read back each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""
    return round_trip_tokens(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", export_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads its input from Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, export_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return export_stage(spark, docs, sf_dir)
