"""Encode and decode snapshot documents on the topic: one UTF-8 JSON object per message, keyed by station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.functions.content import BLANK, MUSIC, SHOW, is_type
from aircheck.functions.json import (
    is_json_string,
    parse_object,
    extract_string,
    to_string_array,
)
from aircheck.functions.times import parse_iso, to_iso
from aircheck.ingest.stations import station_name
from aircheck.operators.rows import with_column_evaluated_once
from aircheck.sources.schemas import (
    DOCUMENT_FIELDS,
    GEO_POINT,
    PODCAST_EPISODE,
    SHOW_FIELDS,
)

_TIMESTAMP_FIELDS = ("snapshot_time", "broadcast_start", "broadcast_end")
_CONTENT_FIELDS = ("current_show", "podcast_episode", "current_track", "blank_title")
_EXTRA_TRACK_STRING_FIELDS = ("musical_group_name", "album_title", "label")

# Other producers nest the podcast flag in the show and use different track field names; both formats are accepted.
# Keys outside the schema, including the transport fields "@version" and "message", are ignored.
_MESSAGE_SCHEMA = f"""struct<
    step_id: string, station_id: string, station_name: string,
    snapshot_time: string, broadcast_start: string, broadcast_end: string,
    content_type: string, is_local_station: boolean, geo_location: {GEO_POINT},
    current_show: struct<{SHOW_FIELDS}, has_podcast: string>, podcast_episode: {PODCAST_EPISODE},
    current_track: struct<
        id: string, title: string, album: string, artists: variant,
        musical_group_name: string, album_title: string, label: string, year: variant>,
    blank_title: string, themes: array<string>, has_podcast: boolean, is_current: boolean>"""


def encode(documents: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Serialize the document fields into ``msg_key`` and ``msg_value``; other columns pass through.

    Nulls are written explicitly, but fields that belong to other content types are omitted.
    """
    formatted = documents.withColumns(
        {name: to_iso(name) for name in _TIMESTAMP_FIELDS}
    )

    def serialize(*content_fields: str) -> Column:
        fields = [
            name
            for name in DOCUMENT_FIELDS
            if name in content_fields or name not in _CONTENT_FIELDS
        ]
        return F.to_json(
            F.struct(*fields, *extra_fields), {"ignoreNullFields": "false"}
        )

    value = (
        F.when(
            is_type(SHOW) & F.isnotnull("podcast_episode"),
            serialize("current_show", "podcast_episode"),
        )
        .when(is_type(SHOW), serialize("current_show"))
        .when(is_type(MUSIC), serialize("current_track"))
        .otherwise(serialize("blank_title"))
    )
    return formatted.withColumns(
        {"msg_key": F.col("station_id"), "msg_value": value}
    ).drop(*DOCUMENT_FIELDS)


def decode(messages: DataFrame) -> DataFrame:
    """Parse messages into typed document fields. Invalid messages keep their raw value and get a ``reason``.

    ``snapshot_time_text`` preserves the original poll time string because document ids are derived from it.
    """
    document = F.col("document")
    track = document["current_track"]
    fields = {
        name: document[name] for name in DOCUMENT_FIELDS if name != "snapshot_time"
    } | {
        "snapshot_time_text": document["snapshot_time"],
        "broadcast_start": parse_iso(document["broadcast_start"]),
        "broadcast_end": parse_iso(document["broadcast_end"]),
        "current_track": track.withField(
            "artists", to_string_array(track["artists"])
        ).withField("year", _parse_year(track["year"])),
        "reason": F.when(F.isnull("msg_value") | (F.col("msg_value") == ""), "empty")
        .when(document.isNull(), "not_object")
        .when(document["station_id"].isNull(), "no_station")
        .when(F.isnull("snapshot_time"), "bad_time"),
    }
    parsed = with_column_evaluated_once(
        messages, "document", parse_object("msg_value", _MESSAGE_SCHEMA)
    )
    with_snapshot_time = with_column_evaluated_once(
        parsed, "snapshot_time", parse_iso(document["snapshot_time"])
    )
    value_if_invalid = F.when(F.isnotnull("reason"), F.col("msg_value"))
    return (
        with_snapshot_time.withColumns(fields)
        .withColumn("msg_value", value_if_invalid)
        .drop("document")
    )


def get_valid_documents(decoded: DataFrame) -> DataFrame:
    """Return the documents decoded from valid messages."""
    return decoded.filter(F.isnull("reason")).drop("reason", "msg_key", "msg_value")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw invalid messages with their rejection reason, deduplicated by offset."""
    return (
        decoded.filter(F.isnotnull("reason"))
        .select("msg_offset", "reason", "msg_key", "msg_value", "received_at")
        .dropDuplicates(["msg_offset"])
    )


def snapshots_to_decoded(snapshots: DataFrame) -> DataFrame:
    """Convert stored snapshots to the decoded message schema, filling message-only fields with null."""
    null_string = F.lit(None).cast("string")
    track = F.col("current_track")
    for name in _EXTRA_TRACK_STRING_FIELDS:
        track = track.withField(name, null_string)
    return snapshots.withColumns(
        {
            "snapshot_time_text": to_iso("snapshot_time"),
            "current_show": F.col("current_show").withField("has_podcast", null_string),
            "current_track": track.withField("year", F.lit(None).cast("int")),
        }
    )


def documents_to_snapshots(documents: DataFrame) -> DataFrame:
    """Convert valid documents to the snapshot log schema, filling nulls in required fields with defaults."""
    return documents.withColumns(
        {
            "station_name": F.coalesce("station_name", station_name()),
            "content_type": F.coalesce("content_type", F.lit(BLANK)),
            "current_show": F.col("current_show").dropFields("has_podcast"),
            "current_track": F.col("current_track").dropFields(
                *_EXTRA_TRACK_STRING_FIELDS, "year"
            ),
            "themes": F.coalesce("themes", F.array()),
            **{
                flag: F.coalesce(flag, F.lit(False))
                for flag in ("is_local_station", "has_podcast", "is_current")
            },
        }
    ).select(F.col("msg_offset").alias("seq"), "received_at", *DOCUMENT_FIELDS)


def _parse_year(value: Column) -> Column:
    """Parse a whole number or a string of one to four digits as an integer. Anything else returns null."""
    pattern = F.when(is_json_string(value), r"^(\d{1,4})\z").otherwise(
        r"^(-?\d+)(\.0+)?\z"
    )
    return F.call_function("regexp_extract", extract_string(value), pattern).try_cast(
        "int"
    )
