"""Streaming jobs, each run until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircheck.sources.inputs import read_table, stream_table
from aircheck.sources.workspace import new_run_dir
from aircheck.streaming import trends
from aircheck.streaming.dashboard import LiveDashboard
from aircheck.streaming.ingest import Indexer, Publisher, SnapshotLog
from aircheck.streaming.job import StreamJob
from aircheck.streaming.lateness import LatenessAudit
from aircheck.streaming.offline import OfflineAlerts
from aircheck.streaming.realtime import RealtimeAnalytics
from aircheck.streaming.sightings import FirstSightings, NowPlaying
from aircheck.streaming.watermarked import ClosedWindowMetrics


def _backfill_windows(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    table_name: str = "snapshots",
) -> DataFrame:
    return job_factory(
        stream_table(spark, data_dir, table_name),
        new_run_dir(spark, "windows"),
        split="day",
    ).drain()


def stream_collect_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per step of each incoming response, then parse its ID and timestamps from the JSON."""
    responses = stream_table(spark, data_dir, "grid_responses")
    messages = Publisher(
        responses,
        read_table(spark, data_dir, "stations"),
        new_run_dir(spark, "publish"),
    ).drain()
    fields = ("step_id", "snapshot_time", "broadcast_start", "broadcast_end")
    parsed_fields = F.json_tuple("msg_value", *fields).alias(*fields)
    return messages.select(
        "response_id", "step_pos", "msg_key", "msg_value", parsed_fields
    )


def stream_enrich_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich topic messages and upsert them into the daily index, keeping one document per station and poll."""
    messages = stream_table(spark, data_dir, "topic_messages")
    index = Indexer(
        messages,
        read_table(spark, data_dir, "brand_rules"),
        new_run_dir(spark, "index"),
    ).drain()
    return index.select(
        "document_id",
        "index_day",
        "msg_offset",
        "station_id",
        "station_brand",
        "snapshot_ts",
        "step_id",
        "content_type",
        "show_title",
        "track_title",
        "theme_count",
    )


def stream_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid message once to the typed snapshot log, and return the log's main columns."""
    log = SnapshotLog(
        stream_table(spark, data_dir, "topic_messages"),
        new_run_dir(spark, "snapshot-log"),
    ).drain()
    return log.select(
        "seq",
        "station_id",
        "snapshot_time",
        "step_id",
        "broadcast_start",
        "content_type",
        "has_podcast",
    )


def stream_realtime_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station, theme, geographic, podcast and live show metrics from the topic."""
    return _backfill_windows(spark, data_dir, RealtimeAnalytics, "topic_messages")


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late rows per window, and write the late rows to a side table."""
    return _backfill_windows(spark, data_dir, LatenessAudit)


def stream_station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's polls, documents and steps per five-minute window."""
    return _backfill_windows(spark, data_dir, trends.station_activity)


def stream_theme_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most aired themes per five-minute window."""
    return _backfill_windows(spark, data_dir, trends.theme_trends)


def stream_music_talk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's music-to-talk ratio over the last hour, every five minutes."""
    return _backfill_windows(spark, data_dir, trends.music_talk_balance)


def stream_theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring pairs of on-air themes per five-minute window."""
    return _backfill_windows(spark, data_dir, trends.theme_pairs)


def stream_geo_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate local stations' on-air content by geographic grid cell and five-minute window."""
    return _backfill_windows(spark, data_dir, trends.geo_patterns)


def stream_popular_show_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when one episode is on air on three or more stations at once."""
    return _backfill_windows(spark, data_dir, trends.popular_episodes)


def stream_broadcast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and duration of each station's on-air steps per five-minute window."""
    return _backfill_windows(spark, data_dir, trends.on_air_metrics)


def stream_podcast_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-air shows that have a podcast per five-minute window."""
    return _backfill_windows(spark, data_dir, trends.podcasts_on_air)


def stream_closed_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each station's final on-air metrics once per window, after the watermark closes the window."""
    snapshots = stream_table(spark, data_dir, "snapshots")
    return ClosedWindowMetrics(snapshots, new_run_dir(spark, "closed-windows")).drain()


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each broadcast when it first arrives."""
    deduped = FirstSightings(
        stream_table(spark, data_dir, "snapshots"),
        new_run_dir(spark, "first-sightings"),
    ).drain()
    return deduped.select(
        "station_id",
        "step_id",
        "broadcast_start",
        "seq",
        "snapshot_time",
        "content_type",
    )


def stream_now_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of the latest on-air step for each station."""
    latest_steps = NowPlaying(
        stream_table(spark, data_dir, "snapshots"), new_run_dir(spark, "now-playing")
    ).drain()
    return latest_steps.select(
        "station_id",
        "snapshot_time",
        "step_id",
        "content_type",
        "title",
        "broadcast_start",
        "broadcast_end",
    )


def stream_offline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a monitored station has no snapshots for over 15 minutes, and resolve it on recovery."""
    snapshots = stream_table(spark, data_dir, "snapshots")
    return OfflineAlerts(
        snapshots,
        read_table(spark, data_dir, "stations"),
        new_run_dir(spark, "offline"),
    ).drain()


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard panels every minute from the data received by then, and return the refresh history."""
    return _backfill_windows(spark, data_dir, LiveDashboard)
