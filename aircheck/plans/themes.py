"""Queries on themes and the theme co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from aircheck.analytics import recommend, theme_network, themes
from aircheck.ingest.catalog import extract_listed_themes
from aircheck.plans.loaders import load_broadcasts, load_snapshots
from aircheck.sources.inputs import read_table, read_tables


def theme_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every aired theme, when it was first and last seen, and whether it is in the catalog."""
    snapshots, catalog_responses = read_tables(
        spark, data_dir, "snapshots", "catalog_responses"
    )
    return themes.build_theme_vocabulary(
        snapshots, extract_listed_themes(catalog_responses)
    )


def theme_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the broadcast count and share per theme at each level of the hierarchy."""
    return themes.compute_theme_distribution(load_broadcasts(spark, data_dir))


def theme_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and weekly broadcasts per theme, with the change from the previous period."""
    return themes.compute_theme_trends(load_broadcasts(spark, data_dir))


def theme_daily_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each top-level category's share of broadcasts by hour of day."""
    return themes.compute_hour_of_day_distribution(load_broadcasts(spark, data_dir))


def special_coverage(
    spark: SparkSession, data_dir: str, min_stations: int = 5
) -> DataFrame:
    """Detect special events: themes aired by at least ``min_stations`` stations in the same hour."""
    return themes.detect_special_coverage(
        load_broadcasts(spark, data_dir), min_stations
    )


def cross_station_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily theme overlap between stations in the same network."""
    return themes.compute_station_theme_overlap(
        load_broadcasts(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the broadcasts in which each pair of themes co-occurs."""
    return theme_network.compute_cooccurrence(load_broadcasts(spark, data_dir))


def theme_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's degree, weighted degree and highest-weight neighbour."""
    return theme_network.compute_degrees(load_broadcasts(spark, data_dir))


def theme_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each theme's centrality in the co-occurrence graph using weighted PageRank."""
    return theme_network.compute_theme_pagerank(load_broadcasts(spark, data_dir))


def theme_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group themes into editorial clusters using connected components over strong co-occurrence edges."""
    return theme_network.find_theme_clusters(load_broadcasts(spark, data_dir))


def similar_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each show, recommend the top five shows in the same network by theme similarity."""
    return recommend.find_similar_shows(
        load_snapshots(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def approx_similar_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each show, find up to five similar shows across all networks using MinHash."""
    return recommend.find_similar_shows_approx(load_snapshots(spark, data_dir))


def hourly_theme_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly broadcasts per theme over the full history, with the change from the previous hour."""
    return themes.compute_hourly_theme_trends(load_broadcasts(spark, data_dir))
