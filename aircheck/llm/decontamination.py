"""Benchmark contamination detection for training documents, using a positional index of the documents.

Each benchmark item is split into n-grams of ``ngram_size`` words; a shorter item yields a single n-gram, and an item
without words yields none. A document's word counts as a hit if it lies within any occurrence of any n-gram.

Each document row is evaluated independently, even if its ``doc_id`` is null or duplicated, and null text is treated as
empty. Items with the same ``item_id`` count as one. Items with a null ID produce hits but aren't listed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircheck.llm.frames import broadcast_if_small, scratch_tables, stored
from aircheck.llm.phrase_index import PhraseIndex, build_postings, extract_terms


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and run :func:`detect_contamination_in_index` on it."""
    with scratch_tables(docs.sparkSession) as materialize:
        return detect_contamination_in_index(
            PhraseIndex(materialize(build_postings(docs))), benchmark, ngram_size, slop
        )


def detect_contamination_in_index(
    index: PhraseIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and hit ``spans`` per indexed row.

    Spans are disjoint word ranges from ``start`` (inclusive) to ``end`` (exclusive). ``slop`` is the number of extra
    words allowed between the words of a matching n-gram.
    """
    with scratch_tables(benchmark.sparkSession) as materialize:
        ngrams = materialize(_extract_ngrams(benchmark, ngram_size))
        phrases = materialize(
            ngrams.select("terms")
            .distinct()
            .withColumn("phrase_id", F.monotonically_increasing_id())
        )
        matches = index.search(phrases, slop)

        phrase_items = broadcast_if_small(
            materialize(
                ngrams.join(phrases, "terms").select("phrase_id", "item_id").distinct()
            )
        )
        matched_items = (
            matches.select("doc", "phrase_id")
            .distinct()
            .join(phrase_items, "phrase_id")
        )
        doc_items = matched_items.groupBy("doc").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        report = (
            index.documents()
            .join(_merge_spans(matches), "doc", "left")
            .join(doc_items, "doc", "left")
            .fillna(0, "n_hit")
        )
        array_cols = (
            F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")
        )
        return stored(report.select("doc_id", "n_words", "n_hit", *array_cols))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop every row of ``docs`` whose ``doc_id`` has a hit, using a null-safe match. All columns are preserved."""
    hit_ids = (
        detect_contamination(docs, benchmark, ngram_size, slop)
        .filter(F.col("n_hit") > 0)
        .select("doc_id")
        .distinct()
    )
    hit_ids = broadcast_if_small(hit_ids)
    return docs.join(hit_ids, docs["doc_id"].eqNullSafe(hit_ids["doc_id"]), "left_anti")


def _extract_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        "item_id", extract_terms(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    exploded = items.withColumn("first", F.explode(start_positions))
    return exploded.select(
        "item_id", F.slice("words", F.col("first"), ngram_size).alias("terms")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
