"""Queries on episodes: keyword search, person mentions, sentiment and podcasts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircheck.analytics import editorial, search
from aircheck.functions import french
from aircheck.ingest.history import episodes
from aircheck.jobs.episodes import build_term_index, register_podcasts
from aircheck.jobs.search_index import SearchIndex
from aircheck.operators.rows import union_all
from aircheck.plans.loaders import load_snapshots
from aircheck.sources.inputs import read_table, read_tables
from aircheck.sources.workspace import new_run_dir


def _load_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        episodes(load_snapshots(spark, data_dir)),
        read_table(spark, data_dir, "saved_searches"),
        read_table(spark, data_dir, "lexicon"),
    )


def search_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index of titles and descriptions, and return per-term statistics."""
    index = build_term_index(
        *read_tables(spark, data_dir, "snapshots", "lexicon"),
        new_run_dir(spark, "terms")
    )
    return search.compute_term_statistics(index)


def search_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten episodes for each saved search, ranked by BM25."""
    return search.rank(*_load_search_inputs(spark, data_dir))


def search_shows_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank episodes for each saved search, using French stemming to match plural, feminine and conjugated forms."""
    return search.rank(*_load_search_inputs(spark, data_dir), stem=french.stem)


def search_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highlight the terms in each episode title that match a saved search."""
    return search.highlight_matching_titles(*_load_search_inputs(spark, data_dir))


def personality_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the episodes that mention each person in the ``personalities`` table."""
    return editorial.find_person_mentions(
        episodes(load_snapshots(spark, data_dir)),
        read_table(spark, data_dir, "personalities"),
    )


def description_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score for each episode description."""
    return editorial.sentiment(
        episodes(load_snapshots(spark, data_dir)),
        read_table(spark, data_dir, "lexicon"),
    )


def new_podcast_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return podcast episodes missing from the registry, and write an updated registry that includes them."""
    registry = read_table(spark, data_dir, "known_episodes")
    return register_podcasts(
        load_snapshots(spark, data_dir), registry, new_run_dir(spark, "podcasts")
    )


def search_index_upkeep(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Index episode notes in two loads, split by arrival time at ``cutoff``, and run the searches after each."""
    notes, searches, lexicon = read_tables(
        spark, data_dir, "episode_notes", "note_searches", "lexicon"
    )
    index = SearchIndex(spark, new_run_dir(spark, "search-index"))
    results = []
    is_before_cutoff = F.col("received_at") < cutoff
    for load_no, load_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff], start=1
    ):
        index.load(notes.filter(load_filter), lexicon)
        results.append(
            index.search(searches).select(F.lit(load_no).alias("load_no"), "*")
        )
    return union_all(*results)
