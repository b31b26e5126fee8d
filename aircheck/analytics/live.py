"""Point-in-time, time range and geospatial queries for on-air content."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.themes import compute_theme_distribution
from aircheck.functions.content import MUSIC, format_artist_names, is_type, title
from aircheck.functions.geo import distance_km
from aircheck.functions.times import DAY, HOUR, add_seconds, seconds_between
from aircheck.ingest.history import BROADCAST_KEY, broadcasts
from aircheck.ingest.stations import attach_brand, filter_geolocated_stations
from aircheck.operators.joins import overlap_join
from aircheck.operators.ranking import latest
from aircheck.sources.workspace import checkpointed


def on_air(snapshots: DataFrame, now: datetime) -> DataFrame:
    """Return each station's broadcast at ``now``, using only snapshots taken by then. On overlap, use the latest start.

    A step can only be on air if some snapshot shows it spanning ``now``. The earliest start of those steps is a
    lower bound on the history to deduplicate, so no maximum step duration has to be assumed.
    """
    as_of = F.lit(now)
    started = snapshots.filter(
        (F.col("snapshot_time") <= as_of) & (F.col("broadcast_start") <= as_of)
    )
    is_active = F.col("broadcast_end") >= as_of
    earliest_start = started.filter(is_active).agg(F.min("broadcast_start")).scalar()
    active_broadcasts = broadcasts(
        started.filter(F.col("broadcast_start") >= earliest_start)
    ).filter(is_active)
    return latest(
        active_broadcasts, ["station_id"], ["broadcast_start", "step_id"]
    ).withColumn("title", title())


def get_music_on_air(
    snapshots: DataFrame, brand_rules: DataFrame, brand: str, now: datetime
) -> DataFrame:
    """Return the track, artists and album for each station of ``brand`` that is playing music at ``now``."""
    brand_snapshots = attach_brand(snapshots, brand_rules).filter(
        F.col("station_brand") == brand
    )
    return (
        on_air(brand_snapshots, now)
        .filter(is_type(MUSIC))
        .select(
            "station_id",
            "step_id",
            F.col("current_track.title").alias("track_title"),
            format_artist_names().alias("artist"),
            "current_track.album",
            "broadcast_end",
        )
    )


def get_themes_on_air(snapshots: DataFrame, now: datetime) -> DataFrame:
    """Count the stations airing each theme at ``now``, at each level of the theme hierarchy."""
    return compute_theme_distribution(on_air(snapshots, now)).withColumnRenamed(
        "broadcasts", "stations"
    )


def build_station_map(
    snapshots: DataFrame, stations: DataFrame, now: datetime
) -> DataFrame:
    """Return every geolocated local station with its broadcast at ``now``, if any."""
    return (
        filter_geolocated_stations(stations)
        .join(on_air(snapshots, now), "station_id", "left")
        .withColumn("on_air", F.isnotnull("broadcast_end"))
        .select(
            "station_id",
            "lat",
            "lon",
            "on_air",
            "content_type",
            "title",
            "broadcast_end",
        )
    )


def find_nearby_stations(
    stations: DataFrame, snapshots: DataFrame, lat: float, lon: float, radius_km: float
) -> DataFrame:
    """Find local stations within ``radius_km`` of a point, with their broadcast count and last poll time."""
    nearby_stations = (
        filter_geolocated_stations(stations)
        .withColumn("distance_km", distance_km(F.col("lat"), F.col("lon"), lat, lon))
        .filter(F.col("distance_km") <= radius_km)
    )
    activity = (
        snapshots.groupBy(*BROADCAST_KEY)
        .agg(F.max("snapshot_time").alias("last_seen"))
        .groupBy("station_id")
        .agg(F.count("*").alias("broadcasts"), F.max("last_seen").alias("last_seen"))
        # Catalyst pushes this semi join down to the scan when the station list is small enough to broadcast.
        .join(nearby_stations, "station_id", "left_semi")
    )
    return nearby_stations.join(activity, "station_id", "left").fillna(0, "broadcasts")


def find_broadcasts_in_ranges(
    requests: DataFrame,
    broadcast_history: DataFrame,
    default_range_s: int = HOUR,
    range_limit_s: int = DAY,
) -> DataFrame:
    """Join each request to the broadcasts on its station that overlap its time range, with inclusive bounds.

    A null start defaults to ``default_range_s`` seconds before the end. As in the API, a range returns no rows
    if it is reversed or spans ``range_limit_s`` seconds or more.
    """
    start = F.coalesce("range_start", add_seconds("range_end", -default_range_s))
    valid_requests = requests.withColumn("range_start", start).filter(
        seconds_between("range_start", "range_end") < range_limit_s
    )
    return overlap_join(
        valid_requests,
        checkpointed(broadcast_history),
        key=["station_id"],
        left_span=("range_start", "range_end"),
        right_span=("broadcast_start", "broadcast_end"),
        bucket_seconds=2 * HOUR,
    )
