"""Queries on stored documents: maintenance, summaries, filters and live views."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircheck.analytics import documents as reports
from aircheck.analytics import index_questions, live, monitoring
from aircheck.ingest.history import broadcasts, documents
from aircheck.ingest.stations import attach_brand
from aircheck.jobs import history
from aircheck.jobs.dashboard import refresh_dashboard
from aircheck.plans.loaders import load_snapshots
from aircheck.sources.inputs import read_table, read_tables, stream_table
from aircheck.sources.workspace import new_run_dir
from aircheck.streaming.ingest import Indexer

# Default as-of timestamp for the live views. No query reads the wall clock.
DEFAULT_NOW = datetime(2026, 3, 13, 12, 20, tzinfo=UTC)


def _load_documents_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_brand(
        documents(load_snapshots(spark, data_dir)),
        read_table(spark, data_dir, "brand_rules"),
    )


def index_retention(
    spark: SparkSession, data_dir: str, today: date = date(2026, 3, 15)
) -> DataFrame:
    """Write snapshots partitioned by day, drop partitions past the 7-day retention period and deduplicate the rest."""
    store = history.append_to_daily_store(
        load_snapshots(spark, data_dir), new_run_dir(spark, "daily-store")
    )
    return history.apply_retention(store, today).drop("left_on_disk")


def reindex_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich the full history (e.g. after a brand rule change) and report field completeness by day and brand."""
    brand_rules = read_table(spark, data_dir, "brand_rules")
    return reports.compute_field_completeness(
        history.reindex(
            load_snapshots(spark, data_dir), brand_rules, new_run_dir(spark, "reindex")
        ),
        by=["index_day", "station_brand"],
        with_show_title="show_title",
        with_artist="artist",
        with_location="location",
        with_live_flag="is_currently_live",
    )


def index_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all documents and those with a location, and rank the content types and brands."""
    return reports.summarize_documents(
        _load_documents_with_brand(spark, data_dir), ["content_type", "station_brand"]
    )


def recent_snapshots(
    spark: SparkSession, data_dir: str, minutes: int = 5, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` documents within ``minutes`` of the last poll, with the total hit count."""
    snapshots = load_snapshots(spark, data_dir)
    (last_poll_micros,) = snapshots.agg(F.unix_micros(F.max("snapshot_time"))).first()
    now = F.timestamp_micros(F.lit(last_poll_micros).cast("bigint"))
    hits = reports.get_latest_documents(
        documents(reports.filter_recent_documents(snapshots, now, minutes)), limit
    )
    return hits.select(
        "place",
        "seq",
        "station_id",
        "snapshot_time",
        "step_id",
        "content_type",
        "total_hits",
    )


def filter_documents(
    spark: SparkSession,
    data_dir: str,
    brand: str = "Talvre Pays",
    content_type: str = "show",
    is_local: bool = True,
    theme: str = "arvelle",
) -> DataFrame:
    """Filter documents by exact match on brand, content type, local flag and theme."""
    filtered = reports.matching(
        _load_documents_with_brand(spark, data_dir),
        theme,
        station_brand=brand,
        content_type=content_type,
        is_local_station=is_local,
    )
    episode_title = F.col("current_show.title").alias("episode_title")
    return filtered.select(
        "seq",
        "station_id",
        "snapshot_time",
        "step_id",
        "current_show.show_title",
        episode_title,
    )


def theme_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute theme tag coverage for each station's documents."""
    return reports.compute_theme_coverage(documents(load_snapshots(spark, data_dir)))


def overwrite_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each station's data loss from overwrites when all steps of a poll share one document ID."""
    return reports.compute_overwrite_loss(load_snapshots(spark, data_dir))


def monitored_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each network's daily documents, polls and active stations, for monitored stations only."""
    return monitoring.compute_network_volume(
        load_snapshots(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's polls into contiguous runs and report the outages between them."""
    return monitoring.detect_outages(load_snapshots(spark, data_dir))


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of poll-to-arrival latency."""
    return monitoring.compute_delivery_latency(load_snapshots(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Refresh the dashboard's panel tables for the 15-minute window ending at ``now``."""
    return refresh_dashboard(
        load_snapshots(spark, data_dir), new_run_dir(spark, "dashboard"), now
    )


def now_playing(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the broadcast on air at ``now`` for each station."""
    return live.on_air(load_snapshots(spark, data_dir), now).select(
        "station_id",
        "station_name",
        "step_id",
        "content_type",
        "title",
        "current_show.show_title",
        F.array_join("themes", "|").alias("themes"),
        "broadcast_start",
        "broadcast_end",
    )


def music_now(
    spark: SparkSession,
    data_dir: str,
    brand: str = "Zimbre",
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return the tracks playing on a brand's stations at ``now``."""
    return live.get_music_on_air(
        load_snapshots(spark, data_dir),
        read_table(spark, data_dir, "brand_rules"),
        brand,
        now,
    )


def theme_pulse(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the themes on air at ``now``, with a station count for each."""
    return live.get_themes_on_air(load_snapshots(spark, data_dir), now)


def local_station_map(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each local station's coordinates and its broadcast at ``now``, for display on a map."""
    return live.build_station_map(
        load_snapshots(spark, data_dir), read_table(spark, data_dir, "stations"), now
    )


def stations_within_radius(
    spark: SparkSession,
    data_dir: str,
    lat: float = 47.0,
    lon: float = 2.0,
    radius_km: float = 200.0,
) -> DataFrame:
    """Find the local stations within ``radius_km`` of a point, with their broadcast counts."""
    return live.find_nearby_stations(
        *read_tables(spark, data_dir, "stations", "snapshots"), lat, lon, radius_km
    )


def grid_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve schedule range requests from the stored history to avoid calling the API again."""
    requests, snapshots = read_tables(spark, data_dir, "grid_requests", "snapshots")
    columns = (
        "seq",
        "station_id",
        "step_id",
        "content_type",
        "broadcast_start",
        "broadcast_end",
    )
    return live.find_broadcasts_in_ranges(
        requests, broadcasts(snapshots).select(*columns)
    ).select("request_id", *columns)


def live_index_queries(
    spark: SparkSession, data_dir: str, brand: str = "Talvre Pays"
) -> DataFrame:
    """Populate the live index from the topic, then run count, facet, recency and brand queries against it."""
    topic = stream_table(spark, data_dir, "topic_messages")
    index = Indexer(
        topic, read_table(spark, data_dir, "brand_rules"), new_run_dir(spark, "index")
    ).drain()
    brand_hits = index_questions.get_latest_document_ids(
        reports.matching(index, station_brand=brand), "brand_filter", 1
    )
    return index_questions.summary(index).unionByName(brand_hits)
