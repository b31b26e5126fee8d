"""Tests for collector and monitoring reports on synthetic polls, with hand-computed expected values."""

from datetime import date

import pytest

from aircheck.analytics import collection, monitoring
from aircheck.ingest import responses
from tests.builders import (
    NOON,
    make_broadcast,
    at,
    epoch,
    make_dataframe,
    message,
    response,
    snapshot,
    station,
)
from tests.compare import assert_rows

TODAY = date(2026, 3, 13)
TOMORROW = date(2026, 3, 14)
MIDNIGHT = at(hours=12)


@pytest.fixture(scope="module")
def landed(spark):
    """Two cycles that start together, with a duplicate response and three failures, and a third cycle at midnight."""
    ok_response = response(
        {"id": "a", "title": "Filler", "start": epoch(), "end": epoch(60)},
        None,
        {"start": epoch()},
    )
    rows = [
        ok_response,
        ok_response,
        response(station_id="BAD", http_status=400, fetched_at=at(5)),
        response(cycle_id=2, http_status=None, body=None),
        response(cycle_id=2, http_status=429, fetched_at=at(9)),
        response(cycle_id=3, fetched_at=MIDNIGHT),
    ]
    return make_dataframe(spark, "grid_responses", rows)


@pytest.fixture(scope="module")
def stations(spark):
    return make_dataframe(
        spark, "stations", [station(), station("MUTE"), station("OFF", monitored=False)]
    )


def test_cycle_running_total_counts_only_successful_requests(landed):
    assert_rows(
        collection.compute_cycle_stats(responses.summarize_responses(landed)).drop(
            "network_id"
        ),
        (1, NOON, at(5), 2, 1, 2, 1, 1),
        (2, NOON, at(9), 1, 0, 0, 0, 1),
        (3, MIDNIGHT, MIDNIGHT, 1, 0, 0, 1, 2),
    )


def test_stations_without_documents_include_polled_and_unpolled(landed, stations):
    no_documents_df = collection.find_stations_without_documents(
        responses.summarize_responses(landed), stations
    )
    assert_rows(
        no_documents_df,
        (1, 2, "ALPHA", 2),
        (1, 3, "ALPHA", 1),
        *((1, cycle_id, "MUTE", 0) for cycle_id in (1, 2, 3)),
    )


def test_step_can_fail_multiple_quality_checks(landed):
    assert_rows(
        collection.compute_step_quality(responses.summarize_responses(landed)),
        ("ALPHA", 3, 1, 0, 2, 1, 1, 1),
    )


def test_station_id_is_invalid_only_if_all_polls_are_rejected(landed, stations):
    assert_rows(
        collection.compute_poll_health(
            responses.get_response_outcomes(landed), stations
        ),
        ("ALPHA", 4, 0, 1, 1 / 4, NOON, False, True),
        ("BAD", 1, 1, 0, 0, None, True, None),
    )


def test_quota_resets_at_midnight(landed):
    assert_rows(
        collection.compute_quota_usage(landed),
        (1, TODAY, 4, 2, 1, 1, at(9), 0.001, 144),
        (1, TOMORROW, 1, 1, 1, 0, None, 0.001, 288),
    )


def test_slower_polling_misses_steps_absent_from_first_poll_of_each_interval(spark):
    observations = [
        (0, "a"),
        (0, None),
        (300, "missed"),
        (899, "missed"),
        (899, "b"),
        (900, "b"),
    ]
    snapshots_df = make_dataframe(
        spark,
        "snapshots",
        [
            snapshot(snapshot_time=at(offset_s), step_id=step_id)
            for offset_s, step_id in observations
        ],
    )
    assert_rows(
        collection.estimate_interval_savings(snapshots_df), ("ALPHA", 4, 2, 1 / 2, 4, 1)
    )


def test_topic_throughput_ignores_redelivered_messages(spark):
    duplicate = message("éé", at(3599))
    messages_df = make_dataframe(
        spark,
        "topic_messages",
        [
            duplicate,
            duplicate,
            message(None),
            message("abc", at(3600)) | {"msg_key": None},
        ],
    )
    assert_rows(
        monitoring.compute_topic_throughput(messages_df),
        (NOON, 2, 1, 1, 4, 2, 4),
        (at(3600), 1, 0, 0, 3, 3, 3),
    )


def test_delivery_latency_is_grouped_by_poll_date(spark):
    rows = [snapshot(received_at=at(delay)) for delay in (0, 5, 5, 86_400)]
    latency_df = monitoring.compute_delivery_latency(
        make_dataframe(spark, "snapshots", rows + rows[-1:] * 4)
    )
    assert_rows(latency_df, (TODAY, 4, 86_400, 5, 86_400, 86_400))


def test_network_volume_deduplicates_documents_and_excludes_unmonitored_stations(
    spark, stations
):
    rows = [snapshot(), snapshot(), snapshot(step_id=None), snapshot(station_id="OFF")]
    volume_df = monitoring.compute_network_volume(
        make_dataframe(spark, "snapshots", [*rows, snapshot(snapshot_time=MIDNIGHT)]),
        stations,
    )
    assert_rows(volume_df, (1, TODAY, 2, 1, 1, 2), (1, TOMORROW, 1, 1, 1, 2))


def test_outage_requires_gap_over_fifteen_minutes(spark):
    snapshots_df = make_dataframe(
        spark,
        "snapshots",
        [snapshot(snapshot_time=at(offset_s)) for offset_s in (0, 0, 900, 1801)],
    )
    runs_df = monitoring.detect_outages(snapshots_df).select(
        "run_start", "run_end", "polls", "outage_s"
    )
    assert_rows(runs_df, (NOON, at(900), 2, 901), (at(1801), at(1801), 1, None))


def test_exactly_three_standard_deviations_is_not_an_anomaly(spark):
    baseline_week = [1, 1, 1, 2, 3, 3, 3]
    counts_by_station = {
        "RIM": [*baseline_week, 5],
        "OVER": [*baseline_week, 6],
        "YOUNG": [*baseline_week[1:], 50],
        "FLAT": [2] * 7 + [0, 2],
    }
    rows = [
        make_broadcast(24 * day, station_id=station_id)
        for station_id, daily_counts in counts_by_station.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    anomalies_df = monitoring.detect_activity_anomalies(
        make_dataframe(
            spark, "snapshots", [*rows, make_broadcast(None, station_id="RIM")]
        )
    )
    assert_rows(
        anomalies_df,
        ("OVER", date(2026, 3, 20), 6, 2, 1, 4),
        ("FLAT", date(2026, 3, 20), 0, 2, 0, None),
    )
