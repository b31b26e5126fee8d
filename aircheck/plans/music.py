"""Queries on artists and tracks."""

from pyspark.sql import DataFrame, SparkSession

from aircheck.analytics import music, recommend
from aircheck.ingest.stations import attach_brand
from aircheck.plans.loaders import load_broadcasts
from aircheck.sources.inputs import read_table


def artist_airplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's ten most played artists."""
    return music.get_top_artists(load_broadcasts(spark, data_dir))


def music_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure music diversity as the number of distinct artists per station and hour."""
    return music.compute_diversity(load_broadcasts(spark, data_dir))


def approx_music_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's distinct artist and track counts, per day and over the full history."""
    snapshots = read_table(spark, data_dir, "snapshots")
    brand_rules = read_table(spark, data_dir, "brand_rules")
    return music.estimate_diversity(attach_brand(snapshots, brand_rules))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related artists for each artist, based on co-occurrence by station and hour."""
    return recommend.find_related_artists(load_broadcasts(spark, data_dir))


def artist_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten artists that each station has not played yet, based on its airplay history."""
    return recommend.recommend_artists(load_broadcasts(spark, data_dir))
