"""Jobs that maintain the episode search index and the podcast registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.editorial import find_new_podcasts
from aircheck.analytics.search import build_inverted_index
from aircheck.ingest.history import episodes
from aircheck.sources.files import Folder
from aircheck.sources.inputs import read_path
from aircheck.sources.tables import save


def build_term_index(
    snapshots: DataFrame, lexicon: DataFrame, output: str
) -> DataFrame:
    """Write the ``term_index`` table. Files are sorted by term so that lookups can skip most row groups."""
    index = build_inverted_index(episodes(snapshots), lexicon).sortWithinPartitions(
        "term"
    )
    return save(index, f"{output}/term_index")


def register_podcasts(
    snapshots: DataFrame, registry: DataFrame, output: str
) -> DataFrame:
    """Write and return ``new_episodes``, and add the given and new podcast IDs to the ``registry`` table if missing.

    The registry table is append-only, so it can safely be passed as ``registry`` on the next run.
    """
    new_episodes = save(
        find_new_podcasts(snapshots, registry), f"{output}/new_episodes"
    )
    entries = (
        registry.unionByName(
            new_episodes.select(
                "podcast_id", F.col("first_seen").alias("registered_at")
            )
        )
        .groupBy("podcast_id")
        .agg(F.min("registered_at").alias("registered_at"))
    )
    spark = snapshots.sparkSession
    path = f"{output}/registry"
    if Folder(spark, path).exists():
        entries = entries.join(
            read_path(spark, path, "known_episodes"), "podcast_id", "left_anti"
        )
    entries.write.parquet(path, mode="append")
    return new_episodes
