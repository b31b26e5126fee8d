"""Example-based tests for normalisation, message serialisation and enrichment."""

import json

import pytest
from pyspark.sql import functions as F

from aircheck.ingest import messages
from aircheck.ingest.enrich import enrich
from aircheck.ingest.history import broadcasts, documents
from aircheck.ingest.responses import normalize_responses, get_response_outcomes
from aircheck.ingest.stations import attach_brand
from aircheck.sources import kafka
from aircheck.sources.inputs import read_path, read_table
from aircheck.sources.schemas import DOCUMENT_FIELDS
from tests.builders import (
    NOON,
    at,
    epoch,
    make_dataframe,
    message,
    records,
    response,
    snapshot,
    station,
)
from tests.compare import assert_tables_equal

# Synthetic show step used as test data.
SHOW_STEP = {
    "id": "step-1",
    "start": epoch(-600),
    "end": epoch(),
    "diffusion": {
        "id": "episode-1",
        "title": "Un été",
        "standFirst": "About a summer",
        "url": "https://radio.example/ete",
        "published_date": "1773400000",
        "show": {"id": "show-1", "title": "Seasons"},
        "taxonomiesConnection": {
            "edges": [
                *(
                    {"node": {"type": "theme", "path": path}}
                    for path in ("a/b", "a/b", "", None, "c")
                ),
                {"node": {"type": "tag", "path": "tagged"}},
                {"node": None},
            ]
        },
        "podcastEpisode": {
            "id": "pod-1",
            "url": "audio",
            "playerUrl": "player",
            "duration": 590,
        },
    },
}


def run_normalize(spark, *rows):
    stations = [
        station("ALPHA", station_group="local", lat=44.8, lon=-0.5),
        station("BETA", lat=1.0, lon=1.0),
    ]
    return normalize_responses(
        make_dataframe(spark, "grid_responses", list(rows)),
        make_dataframe(spark, "stations", stations),
    )


def enrich_row(spark, row, **options) -> dict:
    (document,) = records(
        enrich(
            messages.get_valid_documents(
                messages.decode(make_dataframe(spark, "topic_messages", [row]))
            ),
            **options,
        )
    )
    return document


def test_classifies_responses_by_outcome_and_failure_reason(spark):
    # Synthetic failed and malformed responses.
    cases = [
        ({"http_status": None}, "failed", "transport"),
        ({"http_status": 400}, "failed", "http"),
        ({"body": '{"data": {"grid": ['}, "failed", "bad_json"),
        ({"body": '{"errors": null, "data": {"grid": [{}]}}'}, "failed", "errors"),
        ({"body": '{"data": null}'}, "failed", "null_data"),
        ({"body": '{"data": {"grid": null}}'}, "failed", "null_data"),
        ({"body": "{}"}, "empty", None),
        ({"body": '{"data": {"grid": []}}'}, "empty", None),
        ({"body": '{"data": {"errors": 1, "grid": [null]}}'}, "ok", None),
    ]
    responses_df = make_dataframe(
        spark, "grid_responses", [response({}, **fields) for fields, _, _ in cases]
    )
    outcomes = (
        get_response_outcomes(responses_df)
        .orderBy("response_id")
        .select("outcome", "reason")
        .collect()
    )
    assert [tuple(row) for row in outcomes] == [case[1:] for case in cases]


def test_encodes_show_step_as_expected_message(spark):
    (encoded,) = messages.encode(run_normalize(spark, response(SHOW_STEP))).collect()
    assert encoded.msg_key == "ALPHA"
    assert "été" in encoded.msg_value
    assert json.loads(encoded.msg_value) == {
        "step_id": "step-1",
        "station_id": "ALPHA",
        "station_name": "Alpha",
        "snapshot_time": "2026-03-13T12:00:00+00:00",
        "broadcast_start": "2026-03-13T11:50:00+00:00",
        "broadcast_end": "2026-03-13T12:00:00+00:00",
        "content_type": "show",
        "is_local_station": True,
        "geo_location": {"lat": 44.8, "lon": -0.5},
        "current_show": {
            "id": "episode-1",
            "title": "Un été",
            "description": "About a summer",
            "url": "https://radio.example/ete",
            "published_date": "1773400000",
            "show_id": "show-1",
            "show_title": "Seasons",
        },
        "podcast_episode": {
            "id": "pod-1",
            "title": None,
            "audio_url": "audio",
            "player_url": "player",
            "duration": 590,
            "created": None,
        },
        "themes": ["a/b", "a/b", "c"],
        "has_podcast": True,
        "is_current": True,
    }


def test_distinguishes_missing_null_and_empty_fields(spark):
    steps = [
        None,
        {"diffusion": None},
        {"diffusion": {}, "track": {}},
        {"track": None},
        {},
        {"id": None, "title": None},
    ]
    normalized_df = run_normalize(spark, response(*steps)).select(
        "step_pos", "content_type", "step_id", "blank_title", "is_current"
    )
    assert sorted(map(tuple, normalized_df.collect())) == [
        (3, "music", "", None, False),
        (4, "blank", "", "Unknown", False),
        (5, "blank", None, None, False),
    ]


def test_malformed_steps_do_not_affect_valid_steps(spark):
    steps = [
        7,
        {"id": "huge", "start": 2**62, "end": "later"},
        {"id": "fine", "start": epoch()},
    ]
    rows = records(run_normalize(spark, response(*steps)))
    assert {row["step_id"]: row["broadcast_start"] for row in rows} == {
        "huge": None,
        "fine": NOON,
    }


def test_only_stations_listed_as_local_get_coordinates(spark):
    rows = records(
        run_normalize(
            spark, response({}, station_id="BETA"), response({}, station_id="ALPHA_2")
        )
    )
    assert [(row["is_local_station"], row["geo_location"]) for row in rows] == [
        (False, None)
    ] * 2


def test_encode_decode_round_trip(spark, awkward_data):
    original_df = normalize_responses(
        read_table(spark, awkward_data, "grid_responses"),
        read_table(spark, awkward_data, "stations"),
    )
    decoded_df = messages.get_valid_documents(
        messages.decode(messages.encode(original_df))
    )
    columns = ["response_id", "step_pos", "snapshot_time_text", *DOCUMENT_FIELDS]
    assert_tables_equal(
        decoded_df.select(columns),
        messages.snapshots_to_decoded(original_df).select(columns),
    )


def test_routes_document_by_utc_snapshot_date(spark):
    transport_fields = {"@version": "1", "message": "relayed"}
    document = enrich_row(
        spark,
        message(snapshot_time="2026-03-13T20:05:00.994060-04:00", **transport_fields),
    )
    assert document["document_id"] == "ALPHA_2026-03-13T20:05:00.994060-04:00"
    assert (document["index_day"], document["snapshot_ts"]) == (
        "2026.03.14",
        at(300.994, hours=12),
    )
    assert document["is_currently_live"] is None
    assert not {"@version", "message", "geo_location"} & set(document)


@pytest.mark.parametrize(
    ("fallback", "expected"), [(True, ("A, B", "L")), (False, (None, None))]
)
def test_falls_back_to_collector_track_fields_when_enabled(spark, fallback, expected):
    track = {"album": "L", "artists": ["A", None, "B"]}
    document = enrich_row(spark, message(current_track=track), track_fallback=fallback)
    assert (document["artist"], document["album"]) == expected


def test_deduplicates_broadcasts_by_latest_poll_and_documents_by_last_write(spark):
    rows = [
        snapshot(snapshot_time=at(300), blank_title="newer poll"),
        snapshot(blank_title="older poll"),
        snapshot(blank_title="older poll, corrected"),
    ]
    snapshots_df = make_dataframe(spark, "snapshots", rows + rows)
    assert [row.blank_title for row in broadcasts(snapshots_df).collect()] == [
        "newer poll"
    ]
    assert sorted(row.blank_title for row in documents(snapshots_df).collect()) == [
        "newer poll",
        "older poll, corrected",
    ]


def test_joined_brand_rules_match_inlined_rules(spark, awkward_data):
    requests_df = read_table(spark, awkward_data, "grid_requests")
    rules_df = read_table(spark, awkward_data, "brand_rules")
    inlined_df = attach_brand(requests_df, rules_df)
    assert_tables_equal(
        attach_brand(requests_df, rules_df, max_inline=1).select(inlined_df.columns),
        inlined_df,
    )


def test_reads_responses_from_json_lines(spark, tmp_path):
    row = response(SHOW_STEP, fetched_at=at(0.000123))
    (tmp_path / "landed.json").write_text(
        json.dumps(row, default=lambda timestamp: timestamp.isoformat())
    )
    assert_tables_equal(
        read_path(spark, str(tmp_path), "grid_responses", "json"),
        make_dataframe(spark, "grid_responses", [row]),
    )


def test_kafka_records_round_trip_with_unique_ordered_offsets(spark):
    messages_df = make_dataframe(
        spark,
        "topic_messages",
        [{**message(f"é{i}"), "msg_offset": i} for i in range(4)],
    )
    message_index = F.right(F.col("value").cast("string"), F.lit(1)).cast("int")
    kafka_df = kafka.to_kafka_records(messages_df).withColumns(
        {
            "partition": message_index % 2,
            "offset": F.floor(message_index / 2),
            "timestamp": F.lit(NOON),
        }
    )
    received = kafka.to_topic_messages(kafka_df).orderBy("msg_offset").collect()
    assert [(row.msg_key, row.msg_value) for row in received] == [
        ("ALPHA", f"é{i}") for i in range(4)
    ]
    assert len({row.msg_offset for row in received}) == 4


def test_parses_kafka_url_and_requires_topic():
    assert kafka.parse_url("kafka://one:9092,two:9092/schedule") == (
        "one:9092,two:9092",
        "schedule",
    )
    with pytest.raises(ValueError, match="SERVERS/TOPIC"):
        kafka.parse_url("kafka://one:9092")
