"""Queries on the raw API responses landed by the collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircheck.analytics import collection
from aircheck.functions.content import MUSIC, SHOW, is_type, title
from aircheck.ingest import responses, stations
from aircheck.jobs import collect
from aircheck.operators.rows import ensure_min_partitions
from aircheck.sources.inputs import read_table, read_tables
from aircheck.sources.workspace import new_run_dir


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_responses")


def _load_response_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.summarize_responses(
        ensure_min_partitions(_load_responses(spark, data_dir))
    )


def _load_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_response_outcomes(
        ensure_min_partitions(_load_responses(spark, data_dir))
    )


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snapshot table from raw responses and return the common columns of the stored rows."""
    inputs = read_tables(spark, data_dir, "grid_responses", "stations")
    snapshots = collect.collect_snapshots(*inputs, new_run_dir(spark, "collect"))
    return snapshots.select(
        "response_id",
        "step_pos",
        "station_id",
        "station_name",
        "snapshot_time",
        "step_id",
        "content_type",
        "broadcast_start",
        "broadcast_end",
        "blank_title",
        "is_local_station",
        "geo_location.*",
        "is_current",
    )


def responses_to_brand_airtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw responses and report each brand's broadcasts and airtime by content type."""
    inputs = read_tables(spark, data_dir, "grid_responses", "stations", "brand_rules")
    return collect.report_brand_airtime(*inputs, new_run_dir(spark, "brand-airtime"))


def export_station_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each station's first two documents as JSON Lines for manual inspection, and read them back."""
    inputs = read_tables(spark, data_dir, "grid_responses", "stations")
    samples = collect.export_samples(*inputs, new_run_dir(spark, "samples"))
    return samples.select(
        "station_id",
        "sample_no",
        "snapshot_time",
        "step_id",
        "content_type",
        title().alias("title"),
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as ok, empty or failed, with the reason for any failure."""
    return _load_response_outcomes(spark, data_dir).select(
        "response_id", "station_id", "outcome", "reason", "grid_length"
    )


def normalize_show_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every show step into episode, series, theme and podcast columns."""
    shows = responses.extract_grid_steps(_load_responses(spark, data_dir)).filter(
        is_type(SHOW)
    )
    return shows.select(
        "response_id",
        "step_pos",
        "current_show.*",
        F.array_join("themes", "|").alias("themes"),
        "has_podcast",
        F.col("podcast_episode.id").alias("podcast_id"),
        "podcast_episode.audio_url",
        "podcast_episode.player_url",
        F.col("podcast_episode.duration").alias("podcast_duration_s"),
    ).withColumnRenamed("id", "episode_id")


def normalize_track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every music step into track, album and artist columns."""
    tracks = responses.extract_grid_steps(_load_responses(spark, data_dir)).filter(
        is_type(MUSIC)
    )
    artist_names = F.array_compact("current_track.artists")
    return tracks.select(
        "response_id",
        "step_pos",
        "station_id",
        F.col("current_track.id").alias("track_id"),
        "current_track.title",
        "current_track.album",
        F.array_join(artist_names, "|").alias("artists"),
        F.array_size(artist_names).alias("artist_count"),
    )


def collection_cycle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polled and successful stations, documents and cumulative requests for each polling cycle."""
    return collection.compute_cycle_stats(_load_response_summaries(spark, data_dir))


def step_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw steps per station that were dropped or needed a default value."""
    return collection.compute_step_quality(_load_response_summaries(spark, data_dir))


def silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monitored stations that produced no documents, per polling cycle."""
    return collection.find_stations_without_documents(
        _load_response_summaries(spark, data_dir), _stations(spark, data_dir)
    )


def station_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polling health per station to identify IDs that are invalid or rarely return steps."""
    return collection.compute_poll_health(
        _load_response_outcomes(spark, data_dir), _stations(spark, data_dir)
    )


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each collector's daily requests with its quota, and project usage for a full day of polling."""
    return collection.compute_quota_usage(_load_responses(spark, data_dir))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension, including polled stations missing from the ``stations`` table."""
    return stations.build_station_directory(
        *read_tables(spark, data_dir, "stations", "grid_responses", "brand_rules")
    )


def poll_interval_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests saved and broadcasts missed if stations were polled every 15 minutes."""
    return collection.estimate_interval_savings(
        read_table(spark, data_dir, "snapshots")
    )


def request_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests saved per station by caching each response until its current step ends."""
    return collection.estimate_cache_savings(read_table(spark, data_dir, "snapshots"))


def polling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which monitored stations to poll and the polling interval their network's quota allows."""
    return collection.build_polling_plan(
        _load_response_outcomes(spark, data_dir), _stations(spark, data_dir)
    )
