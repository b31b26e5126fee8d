"""Tests for airtime reports on a synthetic schedule, with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from aircheck.analytics import airtime
from tests.builders import make_broadcast, at, make_dataframe
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def grid(spark):
    """Two shows with the same start, a track crossing an hour boundary, and steps with null, equal or reversed bounds."""
    show_fields = {"content_type": "show", "current_show": {"show_id": "s"}}
    rows = [
        make_broadcast(
            0, 1, has_podcast=True, podcast_episode={"duration": 3000}, **show_fields
        ),
        make_broadcast(0, 0.5, podcast_episode={"duration": 99}, **show_fields),
        make_broadcast(0.75, 1.25, content_type="music"),
        make_broadcast(3, None),
        make_broadcast(1, 1, station_id="BETA", content_type="music"),
        make_broadcast(1, 0.5, station_id="BETA", content_type="music"),
        make_broadcast(None, 1, station_id="BETA"),
    ]
    return make_dataframe(spark, "snapshots", rows)


def test_duration_requires_valid_time_range(grid):
    assert_rows(
        airtime.compute_airtime_metrics(grid),
        ("ALPHA", 4, 2, 3, 7200, 2400, 2700),
        ("BETA", 3, 0, 1, 0, 0, None),
    )


def test_music_talk_ratio_is_null_without_talk(grid):
    assert_rows(
        airtime.compute_music_talk_ratio(grid),
        ("ALPHA", 1, 2, 1, 1800, 5400, 0, 1 / 2, 1 / 3),
        ("BETA", 2, 0, 1, 0, 0, 0, None, None),
    )


def test_content_share_is_relative_to_parent_rollup_level(grid):
    assert_rows(
        airtime.compute_content_distribution(grid),
        ("total", None, None, 7, 1),
        ("station", "ALPHA", None, 4, 4 / 7),
        ("detail", "ALPHA", "show", 2, 1 / 2),
        ("detail", "ALPHA", "music", 1, 1 / 4),
        ("detail", "ALPHA", "blank", 1, 1 / 4),
        ("station", "BETA", None, 3, 3 / 7),
        ("detail", "BETA", "music", 2, 2 / 3),
        ("detail", "BETA", "blank", 1, 1 / 3),
    )


def test_histogram_buckets_are_start_inclusive_and_zero_filled(grid):
    counts = [(3, 2, 1, 0), (2, 0, 2, 0), (0, 0, 0, 0), (1, 0, 0, 1)]
    assert_rows(
        airtime.compute_start_time_histogram(grid),
        *((at(hours=hour), *row) for hour, row in enumerate(counts))
    )


def test_hourly_airtime_treats_end_time_as_exclusive(grid):
    assert_rows(
        airtime.compute_hourly_airtime(grid, ["content_type"]),
        (at(), "show", 5400, 2),
        (at(), "music", 900, 1),
        (at(hours=1), "music", 900, 1),
    )


def test_stations_without_a_brand_are_reported_under_null(grid):
    assert_rows(
        airtime.brand_airtime(
            grid.withColumn(
                "station_brand", F.when(F.col("station_id") == "ALPHA", "A")
            )
        ),
        ("A", "show", 1, 2, 5400, 2700),
        ("A", "music", 1, 1, 1800, 1800),
        ("A", "blank", 1, 1, 0, None),
        (None, "music", 1, 2, 0, 0),
        (None, "blank", 1, 1, 0, None),
    )


def test_mean_podcast_duration_excludes_unavailable_podcasts(grid):
    assert_rows(
        airtime.compute_podcast_availability(grid), ("ALPHA", "s", 2, 1, 1 / 2, 3000)
    )


def test_geo_distribution_requires_local_station_and_both_coordinates(spark):
    location_fields = {
        "is_local_station": True,
        "geo_location": {"lat": 0.0, "lon": 2.0},
    }
    rows = [
        make_broadcast(0, 3, content_type="show", **location_fields),
        make_broadcast(3, 4, **location_fields),
        make_broadcast(0, None, station_id="OPEN", **location_fields),
        make_broadcast(
            0, 1, station_id="HALF", is_local_station=True, geo_location={"lat": 1.0}
        ),
        make_broadcast(
            0, 1, station_id="NATIONAL", geo_location={"lat": 1.0, "lon": 2.0}
        ),
    ]
    assert_rows(
        airtime.compute_geo_distribution(make_dataframe(spark, "snapshots", rows)),
        ("ALPHA", 0, 2, "show", 1, 10800, 3 / 4),
        ("ALPHA", 0, 2, "blank", 1, 3600, 1 / 4),
        ("OPEN", 0, 2, "blank", 1, 0, None),
    )
