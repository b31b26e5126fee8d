"""Enrich documents with flattened and derived fields for filtering, charting and routing."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.functions.content import format_artist_names, is_on_air
from aircheck.functions.text import nullify_placeholder
from aircheck.functions.themes import extract_categories
from aircheck.functions.times import truncate_to_millis, utc_date
from aircheck.ingest.stations import attach_brand


def enrich(
    documents: DataFrame,
    brand_rules: DataFrame | None = None,
    as_of: str = "received_at",
    track_fallback: bool = True,
    keep_verbatim: Collection[str] = (),
) -> DataFrame:
    """Enrich decoded documents row by row. ``station_brand`` is only added if ``brand_rules`` is given.

    The ``as_of`` column is used instead of the current time, so a replay produces the same live flags.
    ``keep_verbatim`` lists the string columns that must not be scrubbed because they are part of a key.
    """
    if brand_rules is not None:
        documents = attach_brand(documents, brand_rules)
    return (
        documents.withColumnRenamed("geo_location", "location")
        .transform(flatten_show)
        .transform(flatten_track, track_fallback)
        .transform(derive_fields, as_of)
        .transform(add_routing)
        .transform(scrub_placeholders, keep_verbatim)
    )


def flatten_show(documents: DataFrame) -> DataFrame:
    """Copy show fields to top-level columns and set ``has_podcast`` if the top-level or nested flag is true."""
    nested_flag = F.col("current_show.has_podcast") == "true"
    return documents.withColumns(
        {
            "show_title": F.col("current_show.show_title"),
            "episode_title": F.col("current_show.title"),
            "show_url": F.col("current_show.url"),
            "description": F.col("current_show.description"),
            "has_podcast": F.coalesce(F.col("has_podcast") | nested_flag, F.lit(False)),
        }
    )


def flatten_track(documents: DataFrame, fallback: bool = True) -> DataFrame:
    """Copy track fields to top-level columns.

    ``musical_group_name`` and ``album_title`` take precedence. With ``fallback``, nulls are filled from the
    collector's ``artists`` and ``album`` fields; without it, the collector's tracks have a null artist and album.
    """
    artist = F.col("current_track.musical_group_name")
    album = F.col("current_track.album_title")
    return documents.withColumns(
        {
            "track_title": F.col("current_track.title"),
            "artist": F.coalesce(artist, format_artist_names()) if fallback else artist,
            "album": F.coalesce(album, "current_track.album") if fallback else album,
            "release_year": F.col("current_track.year"),
            "music_label": F.col("current_track.label"),
        }
    )


def derive_fields(documents: DataFrame, as_of: str) -> DataFrame:
    """Add timestamps at the index's millisecond precision, the live flag, and the theme count and categories."""
    derived_cols = {
        "snapshot_ts": truncate_to_millis("snapshot_time"),
        "broadcast_start_time": truncate_to_millis("broadcast_start"),
        "broadcast_end_time": truncate_to_millis("broadcast_end"),
        "theme_count": F.array_size("themes"),
        "theme_categories": extract_categories("themes"),
    }
    is_live = is_on_air(F.col(as_of), "broadcast_start_time", "broadcast_end_time")
    return documents.withColumns(derived_cols).withColumn("is_currently_live", is_live)


def add_routing(documents: DataFrame) -> DataFrame:
    """Add the target daily index, based on poll time, and the document id shared by all steps in a poll."""
    snapshot_date = utc_date("snapshot_time")
    return documents.withColumns(
        {
            "document_id": F.concat("station_id", F.lit("_"), "snapshot_time_text"),
            "index_day": F.replace(
                snapshot_date.cast("string"), F.lit("-"), F.lit(".")
            ),
            "snapshot_date": snapshot_date,
        }
    )


def scrub_placeholders(documents: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Replace unresolved template placeholders with null in top-level string columns. Nested fields are unchanged."""
    string_cols = [
        name
        for name, data_type in documents.dtypes
        if data_type == "string" and name not in keep
    ]
    return documents.withColumns(
        {name: nullify_placeholder(F.col(name)) for name in string_cols}
    )
