"""Queries on broadcasts: the base table, airtime reports and forecasts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aircheck.analytics import airtime, forecast, monitoring
from aircheck.ingest.stations import attach_brand
from aircheck.jobs.broadcasts import (
    BroadcastLoader,
    build_broadcasts,
    report_weekly_shows,
)
from aircheck.plans.loaders import load_broadcasts
from aircheck.sources.inputs import read_table
from aircheck.sources.workspace import new_run_dir


def _load_broadcasts_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_brand(
        load_broadcasts(spark, data_dir), read_table(spark, data_dir, "brand_rules")
    )


def distinct_broadcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots to one stored row per broadcast, with first and last seen timestamps and a poll count."""
    return build_broadcasts(
        read_table(spark, data_dir, "snapshots"), new_run_dir(spark, "broadcasts")
    ).select(
        "station_id",
        "step_id",
        "broadcast_start",
        "seq",
        "content_type",
        "title",
        "broadcast_end",
        "duration_s",
        "has_podcast",
        "first_seen",
        "last_seen",
        "polls",
    )


def incremental_broadcast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the broadcast table incrementally by arrival date, and report the changes from each load."""
    return BroadcastLoader(
        read_table(spark, data_dir, "snapshots"), new_run_dir(spark, "broadcast-loads")
    ).run()


def broadcast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute broadcast and show counts, and total and mean duration, for each station."""
    return airtime.compute_airtime_metrics(load_broadcasts(spark, data_dir))


def station_content_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broadcasts by station and content type, with subtotals and a grand total."""
    return airtime.compute_content_distribution(load_broadcasts(spark, data_dir))


def schedule_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broadcast starts per hour, as a gap-filled time series."""
    return airtime.compute_start_time_histogram(
        load_broadcasts(spark, data_dir)
    ).withColumnRenamed("period_start", "hour_start")


def hourly_airtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly airtime by brand and content type."""
    return airtime.compute_hourly_airtime(_load_broadcasts_with_brand(spark, data_dir))


def music_talk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's music-to-talk ratio, by broadcast count and by airtime."""
    return airtime.compute_music_talk_ratio(load_broadcasts(spark, data_dir))


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geographic distribution of local station content."""
    return airtime.compute_geo_distribution(load_broadcasts(spark, data_dir))


def podcast_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the podcast availability rate and mean podcast duration per station and show."""
    return airtime.compute_podcast_availability(load_broadcasts(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate broadcast duration quantiles per brand and content type."""
    return airtime.compute_duration_quantiles(
        _load_broadcasts_with_brand(spark, data_dir)
    )


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps and overlaps between consecutive broadcasts in each station's daily schedule."""
    return monitoring.count_schedule_gaps(load_broadcasts(spark, data_dir))


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a station's broadcast volume is anomalously high or low relative to the preceding week."""
    return monitoring.detect_activity_anomalies(load_broadcasts(spark, data_dir))


def next_content_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities between content types for each station."""
    return forecast.compute_transition_probabilities(load_broadcasts(spark, data_dir))


def slot_show_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely show per station and 15-minute slot, separately for weekdays and weekends."""
    return forecast.get_top_show_per_slot(load_broadcasts(spark, data_dir))


def next_content_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 12, tzinfo=UTC),
) -> DataFrame:
    """Train a model on broadcasts before ``cutoff`` and predict the next content type for the rest."""
    return forecast.backtest_next_content(load_broadcasts(spark, data_dir), cutoff)


def weekly_show_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the broadcast table and use it to report each show's weekly airtime, reach and podcast share."""
    output_dir = new_run_dir(spark, "weekly-shows")
    stored_broadcasts = build_broadcasts(
        read_table(spark, data_dir, "snapshots"), output_dir
    )
    return report_weekly_shows(
        read_table(spark, data_dir, "catalog_responses"), output_dir, stored_broadcasts
    )
