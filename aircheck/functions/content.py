"""Column expressions for snapshot documents, shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOW = "show"
MUSIC = "music"
BLANK = "blank"
CONTENT_TYPES = (SHOW, MUSIC, BLANK)


def is_type(content_type: str) -> Column:
    """Check whether the document has the given content type."""
    return F.col("content_type") == content_type


def title() -> Column:
    """Return the episode title for shows, the track title for music and ``blank_title`` otherwise."""
    return (
        F.when(is_type(SHOW), F.col("current_show.title"))
        .when(is_type(MUSIC), F.col("current_track.title"))
        .otherwise(F.col("blank_title"))
    )


def duration_s() -> Column:
    """Return the broadcast duration in whole seconds, or null if it is negative or either timestamp is missing."""
    seconds = F.unix_seconds("broadcast_end") - F.unix_seconds("broadcast_start")
    return F.when(seconds >= 0, seconds)


def airtime_s(condition: Column | None = None) -> Column:
    """Sum the non-null durations of rows matching ``condition``, returning 0 if there are none."""
    seconds = duration_s() if condition is None else F.when(condition, duration_s())
    return F.coalesce(F.sum(seconds), F.lit(0))


def is_on_air(
    timestamp: Column,
    start_col: str = "broadcast_start",
    end_col: str = "broadcast_end",
) -> Column:
    """Check whether ``timestamp`` is within the inclusive bounds. Return null if either bound is missing."""
    return F.when(
        F.isnotnull(start_col) & F.isnotnull(end_col),
        timestamp.between(F.col(start_col), F.col(end_col)),
    )


def is_located() -> Column:
    """Check whether the document comes from a local station and has both coordinates."""
    return (
        F.col("is_local_station")
        & F.isnotnull("geo_location.lat")
        & F.isnotnull("geo_location.lon")
    )


def get_credited_artists() -> Column:
    """Return the track's distinct artist names, excluding nulls and empty strings."""
    return F.array_except(
        F.col("current_track.artists"), F.array(F.lit(""), F.lit(None))
    )


def format_artist_names() -> Column:
    """Return the track's artist names as a comma-separated string, or null if there are none."""
    names = F.array_compact("current_track.artists")
    return F.when(F.array_size(names) > 0, F.array_join(names, ", "))
