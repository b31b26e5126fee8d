"""Jobs that build the tables for the live dashboard."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.documents import matching, filter_recent_documents
from aircheck.functions.times import HOUR, MINUTE, hour_of_day, minute_of_day
from aircheck.ingest.history import BROADCAST_KEY, documents
from aircheck.operators.rows import union_all
from aircheck.sources.tables import save
from aircheck.sources.workspace import checkpointed, run_concurrently

VIEW_WINDOW_MINUTES = 15


def _build_panel_label_exprs() -> dict[str, Column]:
    """Map each panel to an array expression of the labels a document is counted under."""
    is_on_map = F.col("is_local_station") & F.isnotnull("geo_location")
    time_parts = hour_of_day("snapshot_time"), minute_of_day("snapshot_time") % (
        HOUR // MINUTE
    )
    hour, minute = (F.lpad(part.cast("string"), 2, "0") for part in time_parts)
    return {
        "station": F.array("station_id"),
        "content": F.array("content_type"),
        "theme": F.array_distinct("themes"),
        "map": F.when(is_on_map, F.array("station_id")),
        "timeline": F.array(F.concat(hour, F.lit(":"), minute)),
    }


def _explode_panel_labels(docs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document, ``panel`` and ``label``, with the broadcast key and ``columns``."""
    panels = _build_panel_label_exprs().items()
    panel_structs = [
        F.struct(F.lit(panel).alias("panel"), labels.alias("labels"))
        for panel, labels in panels
    ]
    per_panel = docs.select(*columns, *BROADCAST_KEY, F.inline(F.array(*panel_structs)))
    return per_panel.withColumn("label", F.explode("labels")).drop("labels")


def refresh_dashboard(
    snapshots: DataFrame,
    output: str,
    now: datetime,
    minutes: int = VIEW_WINDOW_MINUTES,
    station_id: str | None = None,
    content_type: str | None = None,
    theme: str | None = None,
) -> DataFrame:
    """Overwrite each panel's table with its counts for the ``minutes`` up to ``now`` and return their union."""
    recent = filter_recent_documents(snapshots, now, minutes).filter(
        F.col("snapshot_time") <= F.lit(now)
    )
    filtered_docs = matching(
        documents(recent), theme, station_id=station_id, content_type=content_type
    )
    return save_panels(compute_panel_counts(filtered_docs), output)


def compute_panel_counts(docs: DataFrame, *group_cols: str) -> DataFrame:
    """Count documents and distinct broadcasts by ``group_cols``, panel and label."""
    return (
        _explode_panel_labels(docs, *group_cols)
        .groupBy(*group_cols, "panel", "label", *BROADCAST_KEY)
        .count()
        .groupBy(*group_cols, "panel", "label")
        .agg(F.sum("count").alias("documents"), F.count("*").alias("broadcasts"))
    )


def compute_panel_counts_by_minute(
    docs: DataFrame, hour_col: str, num_partitions: int
) -> DataFrame:
    """Compute the same counts as :func:`compute_panel_counts` for every ``minute`` of each hour in ``hour_col``.

    The ``minutes`` column is a bitmask in which bit *n* is set if the document is visible at minute *n*. Documents
    and broadcasts are pre-aggregated by bitmask, so only the counts are exploded per minute, across
    ``num_partitions`` partitions.
    """
    group_cols = (hour_col, "panel", "label")
    labelled = _explode_panel_labels(docs, hour_col, "minutes")
    broadcast_masks = labelled.groupBy(*group_cols, *BROADCAST_KEY).agg(
        F.bit_or("minutes").alias("minutes")
    )
    counts_by_mask = union_all(
        labelled.groupBy(*group_cols, "minutes").agg(F.count("*").alias("documents")),
        broadcast_masks.groupBy(*group_cols, "minutes").agg(
            F.count("*").alias("broadcasts")
        ),
    )
    return (
        counts_by_mask.repartition(num_partitions, *group_cols)
        .withColumn(
            "minute", F.explode(F.sequence(F.lit(0), F.lit(HOUR // MINUTE - 1)))
        )
        .filter(F.bit_get("minutes", "minute") == 1)
        .groupBy(*group_cols, "minute")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("broadcasts").alias("broadcasts"),
        )
    )


def save_panels(counts: DataFrame, output: str) -> DataFrame:
    """Overwrite each panel's table with its rows from ``counts`` and return the union of the tables."""
    counts = checkpointed(counts)
    writers = (
        partial(save, counts.filter(F.col("panel") == panel), f"{output}/{panel}")
        for panel in _build_panel_label_exprs()
    )
    return union_all(*run_concurrently(counts.sparkSession, *writers))
