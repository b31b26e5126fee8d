"""Validate landed schedule responses and convert them to snapshot documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.functions.content import BLANK, MUSIC, SHOW, is_on_air, is_type
from aircheck.functions.json import (
    try_cast_variant,
    is_json_null,
    is_non_empty_object,
    parse_object,
    to_string_array,
)
from aircheck.functions.themes import extract_theme_paths
from aircheck.ingest import steps
from aircheck.ingest.stations import attach_location, station_name
from aircheck.operators.rows import with_column_evaluated_once
from aircheck.sources.schemas import DOCUMENT_FIELDS

OK = "ok"
EMPTY = "empty"
FAILED = "failed"

_DIFFUSION_SCHEMA = f"""struct<
    id: string, title: string, standFirst: string, url: string, published_date: string,
    show: struct<id: string, title: string>, taxonomiesConnection: {steps.TAXONOMIES_SCHEMA}, podcastEpisode: variant>"""
_PODCAST_SCHEMA = "struct<id: string, title: string, url: string, playerUrl: string, duration: bigint, created: string>"
_TRACK_SCHEMA = (
    "struct<id: string, title: string, albumTitle: string, mainArtists: variant>"
)


def is_request_accepted() -> Column:
    """Return whether the API accepted the request. Accepted requests count against the quota regardless of the body."""
    return F.col("http_status") < 400


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace the body with ``outcome``, the failure ``reason`` and, for successful responses, the ``grid``.

    A response with an ``errors`` key is marked as failed even if it also contains valid data.
    """
    parsed = parse_object(
        "body",
        f"struct<errors: variant, data: struct<grid: array<{steps.STEP_SCHEMA}>>>",
    )
    grid = F.col("answer.data.grid")
    body = F.try_parse_json("body")
    reason = (
        F.when(F.isnull("http_status"), "transport")
        .when(~is_request_accepted(), "http")
        .when(F.isnull("answer"), "bad_json")
        .when(F.isnotnull("answer.errors"), "errors")
        .when(
            grid.isNull()
            & (is_json_null(body, "$.data") | is_json_null(body, "$.data.grid")),
            "null_data",
        )
    )
    outcome = (
        F.when(F.isnotnull("reason"), FAILED)
        .when(F.array_size(grid) > 0, OK)
        .otherwise(EMPTY)
    )
    return (
        with_column_evaluated_once(
            responses, "answer", F.when(is_request_accepted(), parsed)
        )
        .withColumn("reason", reason)
        .withColumns(
            {"outcome": outcome, "grid": F.when(F.isnull("answer.errors"), grid)}
        )
        .drop("answer", "body")
    )


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Return one narrow row per response with its outcome and ``grid_length``.

    Bodies are parsed and dropped before deduplication to avoid shuffling them.
    """
    classified = classify_responses(responses)
    return (
        classified.withColumn("grid_length", _count_elements("grid"))
        .drop("grid")
        .dropDuplicates(["response_id"])
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Like :func:`get_response_outcomes`, but also count ``documents`` and steps with data quality issues."""

    def is_missing_id(step: Column) -> Column:
        return F.coalesce(steps.step_id(step), F.lit("")) == ""

    def is_missing_start_or_end(step: Column) -> Column:
        return steps.bound(step["start"]).isNull() | steps.bound(step["end"]).isNull()

    def is_untitled_blank(step: Column) -> Column:
        return (steps.content_type(step) == BLANK) & step["title"].isNull()

    counts = {
        "grid_length": _count_elements("grid"),
        "null_steps": _count_elements("grid", lambda step: step.isNull()),
        "documents": _count_elements("kept"),
        "no_id": _count_elements("kept", is_missing_id),
        "no_bound": _count_elements("kept", is_missing_start_or_end),
        "untitled_blanks": _count_elements("kept", is_untitled_blank),
    }
    return (
        classify_responses(responses)
        .withColumn("kept", F.filter("grid", steps.is_document))
        .withColumns(counts)
        .drop("grid", "kept")
        .dropDuplicates(["response_id"])
    )


def normalize_responses(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one snapshot document per step of each successful response, keyed by ``response_id`` and ``step_pos``."""
    return extract_documents(
        classify_with_location(responses.filter(is_request_accepted()), stations)
    )


def classify_with_location(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station locations to the responses, then deduplicate and classify them."""
    return classify_responses(
        attach_location(responses, stations).dropDuplicates(["response_id"])
    )


def extract_documents(classified: DataFrame) -> DataFrame:
    """Extract snapshot documents from the output of :func:`classify_with_location`."""
    return _explode_grid(classified).select("response_id", "step_pos", *DOCUMENT_FIELDS)


def extract_grid_steps(responses: DataFrame) -> DataFrame:
    """Extract the document fields that can be derived from the responses without the station list.

    Responses are deduplicated before the grids are exploded, so the steps of a response stay together and in order.
    """
    return _explode_grid(
        classify_responses(
            responses.filter(is_request_accepted()).dropDuplicates(["response_id"])
        )
    )


def _explode_grid(classified: DataFrame) -> DataFrame:
    step = F.col("step")
    content_type = steps.content_type(step)
    exploded = (
        classified.withColumnRenamed("fetched_at", "snapshot_time")
        .withColumn("station_name", station_name())
        .select("*", F.posexplode("grid").alias("step_pos", "step"))
        .filter(steps.is_document(step))
    )
    common_cols = {
        "step_id": steps.step_id(step),
        "content_type": content_type,
        "broadcast_start": steps.bound(step["start"]),
        "broadcast_end": steps.bound(step["end"]),
        "blank_title": steps.blank_title(step),
        "diffusion": try_cast_variant(step["diffusion"], _DIFFUSION_SCHEMA),
        "track": try_cast_variant(step["track"], _TRACK_SCHEMA),
    }
    podcast = F.col("diffusion.podcastEpisode")
    content_cols = {
        "current_show": F.when(is_type(SHOW), _build_show_struct(F.col("diffusion"))),
        "podcast_episode": F.when(
            F.col("has_podcast"), _build_podcast_struct(F.col("podcast"))
        ),
        "current_track": F.when(is_type(MUSIC), _build_track_struct(F.col("track"))),
        "themes": extract_theme_paths(F.col("diffusion.taxonomiesConnection.edges")),
        "is_current": F.coalesce(is_on_air(F.col("snapshot_time")), F.lit(False)),
    }
    return (
        exploded.withColumns(common_cols)
        .withColumns(
            {
                "has_podcast": is_non_empty_object(podcast),
                "podcast": try_cast_variant(podcast, _PODCAST_SCHEMA),
            }
        )
        .withColumns(content_cols)
        .drop("outcome", "reason", "grid", "step", "diffusion", "track", "podcast")
    )


def _count_elements(
    array_col: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    return F.coalesce(
        F.array_size(F.filter(array_col, predicate) if predicate else array_col),
        F.lit(0),
    )


def _build_show_struct(diffusion: Column) -> Column:
    return F.struct(
        diffusion["id"].alias("id"),
        diffusion["title"].alias("title"),
        diffusion["standFirst"].alias("description"),
        diffusion["url"].alias("url"),
        diffusion["published_date"].alias("published_date"),
        diffusion["show"]["id"].alias("show_id"),
        diffusion["show"]["title"].alias("show_title"),
    )


def _build_podcast_struct(episode: Column) -> Column:
    return F.struct(
        episode["id"].alias("id"),
        episode["title"].alias("title"),
        episode["url"].alias("audio_url"),
        episode["playerUrl"].alias("player_url"),
        episode["duration"].alias("duration"),
        episode["created"].alias("created"),
    )


def _build_track_struct(track: Column) -> Column:
    return F.struct(
        track["id"].alias("id"),
        track["title"].alias("title"),
        track["albumTitle"].alias("album"),
        to_string_array(track["mainArtists"]).alias("artists"),
    )
