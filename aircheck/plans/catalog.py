"""Queries on catalog responses and paginated schedule fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircheck.ingest import catalog, pages
from aircheck.sources.inputs import read_table


def _load_catalog_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_responses")


def brand_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every brand with its current description and links."""
    return catalog.brands(_load_catalog_responses(spark, data_dir))


def brand_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every brand with its local and web radio stations."""
    return catalog.extract_brand_stations(_load_catalog_responses(spark, data_dir))


def show_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every show with its feed links and themes."""
    return catalog.shows(_load_catalog_responses(spark, data_dir)).withColumn(
        "themes", F.array_join("themes", "|")
    )


def taxonomy_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every theme, tag and dossier, with each theme's position in the hierarchy."""
    return catalog.taxonomies(_load_catalog_responses(spark, data_dir))


def recent_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each show's ten most recent episodes, deduplicated across overlapping lookups."""
    latest_episodes = catalog.get_recent_episodes(
        catalog.extract_show_episodes(_load_catalog_responses(spark, data_dir))
    )
    return latest_episodes.select(
        "show_url",
        "place",
        "episode_id",
        "title",
        "published_at",
        "audio_url",
        "duration_s",
    )


def paginated_grid_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten paginated schedule responses into one table of steps."""
    return pages.explode_page_steps(read_table(spark, data_dir, "grid_pages"))


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each paginated fetch for completeness by following its cursor chain."""
    return pages.audit_pagination(read_table(spark, data_dir, "grid_pages"))
