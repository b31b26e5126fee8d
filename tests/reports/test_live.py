"""Tests for live views of synthetic stations as of noon, with hand-computed expected values."""

import pytest

from aircheck.analytics import live
from tests.builders import NOON, make_broadcast, at, make_dataframe, station
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def polls(spark):
    track_fields = {
        "content_type": "music",
        "current_track": {"title": "Air", "artists": ["One", None, "Two"]},
    }
    rows = [
        make_broadcast(-1, 0, step_id="z", **track_fields),
        make_broadcast(0, 1, step_id="a"),
        make_broadcast(0, 1, step_id="b", blank_title="Filler", themes=["arts/film"]),
        make_broadcast(-1, 0, station_id="ENDING", themes=["arts"], **track_fields),
        make_broadcast(-1, None, station_id="OPEN"),
        make_broadcast(-1, -0.5, station_id="CUT"),
        make_broadcast(-1, 1, station_id="CUT", snapshot_time=at(-1)),
        make_broadcast(-1, 1, station_id="UNSEEN", snapshot_time=at(1)),
    ]
    return make_dataframe(spark, "snapshots", rows)


@pytest.fixture(scope="module")
def stations(spark):
    latitudes = {"ALPHA": 0.0, "CUT": 1.0, "NEW": -1.0, "FAR": 2.0, "ENDING": None}
    local_stations = [
        station(station_id, station_group="local", lat=lat, lon=0.0)
        for station_id, lat in latitudes.items()
    ]
    return make_dataframe(
        spark, "stations", [*local_stations, station("OPEN", lat=0.0, lon=0.0)]
    )


def test_on_air_selects_latest_start_then_highest_step_id(polls):
    assert_rows(
        live.on_air(polls, NOON).select("station_id", "step_id"),
        ("ALPHA", "b"),
        ("ENDING", "step"),
    )


def test_music_on_air_excludes_superseded_tracks(spark, polls):
    rules_df = make_dataframe(
        spark, "brand_rules", [{"rule_no": 1, "id_prefix": "", "brand": "Any"}]
    )
    assert_rows(
        live.get_music_on_air(polls, rules_df, "Any", NOON),
        ("ENDING", "step", "Air", "One, Two", None, NOON),
    )


def test_themes_on_air_counts_stations_per_level(polls):
    assert_rows(
        live.get_themes_on_air(polls, NOON), (1, "arts", 2, 1), (2, "arts/film", 1, 1)
    )


def test_station_map_includes_off_air_local_stations(polls, stations):
    off_air_rows = [
        (station_id, lat, 0, False, None, None, None)
        for station_id, lat in [("CUT", 1), ("NEW", -1), ("FAR", 2)]
    ]
    on_air_row = ("ALPHA", 0, 0, True, "blank", "Filler", at(hours=1))
    assert_rows(
        live.build_station_map(polls, stations, NOON), on_air_row, *off_air_rows
    )


def test_radius_search_includes_boundary_and_unpolled_stations(polls, stations):
    def find_within_radius(radius_km: float):
        return live.find_nearby_stations(stations, polls, 0, 0, radius_km).drop(
            "lat", "lon"
        )

    one_degree_km = pytest.approx(111.2, abs=0.05)
    assert_rows(find_within_radius(0), ("ALPHA", 0, 3, NOON))
    assert_rows(
        find_within_radius(112),
        ("ALPHA", 0, 3, NOON),
        ("CUT", one_degree_km, 1, NOON),
        ("NEW", one_degree_km, 0, None),
    )


def test_range_lookup_has_inclusive_bounds_and_rejects_full_day_ranges(spark):
    ranges = [
        (at(3600), at(7200)),
        (at(3601), at(7200)),
        (None, at(7200)),
        (None, at(7201)),
    ]
    ranges += [(NOON, at(-1, days=1)), (NOON, at(days=1)), (at(60), NOON)]
    requests = [
        {
            "request_id": request_id,
            "station_id": "ALPHA",
            "range_start": start,
            "range_end": end,
        }
        for request_id, (start, end) in enumerate(ranges)
    ]
    broadcasts_df = make_dataframe(
        spark,
        "snapshots",
        [
            make_broadcast(0, 1),
            make_broadcast(0, None),
            make_broadcast(0, 1, station_id="BETA"),
        ],
    )
    matches_df = live.find_broadcasts_in_ranges(
        make_dataframe(spark, "grid_requests", requests), broadcasts_df
    )
    assert_rows(matches_df.select("request_id"), (0,), (2,), (4,))
