"""Queries on pending topic messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircheck.analytics import monitoring
from aircheck.analytics.documents import compute_field_completeness
from aircheck.ingest import messages
from aircheck.ingest.enrich import enrich
from aircheck.jobs import history
from aircheck.operators.rows import ensure_min_partitions
from aircheck.sources.inputs import read_table
from aircheck.sources.workspace import new_run_dir


def _load_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "topic_messages"))


def _enriched(
    spark: SparkSession, data_dir: str, required_field: str, *columns: Column | str
) -> DataFrame:
    """Select enriched columns from valid messages where ``required_field`` is not null.

    Deduplication by offset runs after the projection, so it operates on narrow rows.
    """
    documents = messages.get_valid_documents(
        messages.decode(_load_topic_messages(spark, data_dir))
    ).filter(F.isnotnull(required_field))
    return (
        enrich(documents).select("msg_offset", *columns).dropDuplicates(["msg_offset"])
    )


def enrich_show_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, cleaned show fields and the resolved podcast flag for each show message."""
    show_columns = ("show_title", "episode_title", "show_url", "description")
    nested_title = F.col("current_show.title").alias("nested_title")
    return _enriched(
        spark, data_dir, "current_show", *show_columns, nested_title, "has_podcast"
    )


def enrich_track_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened track fields for each music message, normalised across producer schemas."""
    return _enriched(
        spark,
        data_dir,
        "current_track",
        "track_title",
        "artist",
        "album",
        "release_year",
        "music_label",
    )


def enrich_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's parsed timestamps, live flag, coordinates and theme categories."""
    timestamp_columns = ("snapshot_ts", "broadcast_start_time", "broadcast_end_time")
    derived_columns = (
        *timestamp_columns,
        "is_currently_live",
        "location.*",
        "theme_count",
    )
    categories = F.array_join("theme_categories", "|").alias("theme_categories")
    return _enriched(spark, data_dir, "snapshot_time", *derived_columns, categories)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be indexed, storing the raw message and the rejection reason."""
    table = history.quarantine_invalid_messages(
        messages.decode(_load_topic_messages(spark, data_dir)),
        new_run_dir(spark, "rejects"),
    )
    return table.read().drop(table.partition)


def merge_step_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending messages into the stored history and return the merge action for each document."""
    snapshots = read_table(spark, data_dir, "snapshots")
    merged = history.merge_messages(
        snapshots, _load_topic_messages(spark, data_dir), new_run_dir(spark, "merge")
    )
    return merged.select(
        "station_id",
        "snapshot_time",
        "step_id",
        "broadcast_start",
        "snapshot_date",
        "content_type",
        "broadcast_end",
        "has_podcast",
        "action",
    )


def union_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of snapshots and messages, and report field completeness by source and day."""
    combined = history.combine_sources(
        read_table(spark, data_dir, "snapshots"),
        _load_topic_messages(spark, data_dir),
        new_run_dir(spark, "union"),
    )
    return compute_field_completeness(
        combined,
        by=["source", "snapshot_date"],
        with_location="geo_location",
        with_show="current_show",
        with_track="current_track",
        with_themes="themes",
        with_label="current_track.label",
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's hourly volume, message sizes and redeliveries."""
    return monitoring.compute_topic_throughput(
        read_table(spark, data_dir, "topic_messages")
    )
