"""Queries over stored documents: counts, facets, filters and coverage."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.functions.times import MINUTE, add_seconds, utc_date
from aircheck.ingest.history import BROADCAST_KEY, DOCUMENT_KEY
from aircheck.operators.ranking import top
from aircheck.operators.rows import union_all
from aircheck.sources.workspace import checkpointed


def matching(
    documents: DataFrame, theme: str | None = None, **filters: object
) -> DataFrame:
    """Return the documents tagged with ``theme`` whose fields equal the values in ``filters``.

    A list matches any of its values, and ``None`` disables a filter.
    """
    if theme is not None:
        documents = documents.filter(F.array_contains("themes", theme))
    for field, value in filters.items():
        if value is not None:
            documents = documents.filter(F.col(field).isin(value))
    return documents


def filter_recent_documents(
    documents: DataFrame, now: Column | datetime, minutes: int
) -> DataFrame:
    """Return documents polled at most ``minutes`` before ``now``, pruning ``snapshot_date`` partitions if present."""
    cutoff = add_seconds(F.lit(now), -minutes * MINUTE)
    if "snapshot_date" in documents.columns:
        documents = documents.filter(F.col("snapshot_date") >= utc_date(cutoff))
    return documents.filter(F.col("snapshot_time") >= cutoff)


def get_latest_documents(
    documents: DataFrame, count: int = 10, tie_break: str = "seq"
) -> DataFrame:
    """Return the ``count`` most recently polled documents, with the input row count as ``total_hits``."""
    total = documents.agg(F.count("*")).scalar()
    return top(
        documents, [F.desc("snapshot_time"), F.desc(tie_break)], count
    ).withColumn("total_hits", total)


def count_top_terms(
    df: DataFrame, field: str, size: int = 10, weight: str | None = None
) -> DataFrame:
    """Return exact counts of a field's top ``size`` non-null values. Pass ``weight`` for pre-aggregated rows."""
    counts = (
        df.filter(F.isnotnull(field))
        .groupBy(F.col(field).cast("string").alias("term"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("documents"))
    )
    return top(counts, [F.desc("documents"), "term"], size).select(
        F.lit(field).alias("facet"), "*"
    )


def summarize_documents(
    documents: DataFrame,
    fields: Sequence[str],
    size: int = 10,
    location: str = "geo_location",
) -> DataFrame:
    """Return the total document count, the count with a location, and the most frequent values of each field."""
    counts = checkpointed(
        documents.groupBy(*fields).agg(
            F.count("*").alias("all"), F.count(location).alias("with_location")
        )
    )
    totals = [
        F.struct(
            F.lit("total").alias("facet"),
            F.lit(term).alias("term"),
            F.coalesce(F.sum(term), F.lit(0)).alias("documents"),
            F.lit(rank).alias("place"),
        )
        for rank, term in enumerate(("all", "with_location"), start=1)
    ]
    facets = [count_top_terms(counts, field, size, weight="all") for field in fields]
    return union_all(
        counts.agg(F.array(*totals).alias("totals")).select(F.inline("totals")), *facets
    )


def compute_theme_coverage(documents: DataFrame) -> DataFrame:
    """Count documents, documents with themes, theme occurrences and distinct themes per station."""
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    return (
        documents.select(
            "station_id", F.posexplode_outer("themes").alias("position", "theme")
        )
        .groupBy("station_id")
        .agg(
            F.count_if(is_first_row).alias("documents"),
            F.count_if(F.col("position") == 0).alias("documents_with_themes"),
            F.count("position").alias("theme_occurrences"),
            F.count_distinct("theme").alias("distinct_themes"),
        )
    )


def compute_field_completeness(
    documents: DataFrame, by: Sequence[str], **fields: str
) -> DataFrame:
    """Compute ``row_count`` and each field's non-null count per group, using the keyword names as column aliases."""
    non_null_counts = [F.count(field).alias(name) for name, field in fields.items()]
    return documents.groupBy(*by).agg(F.count("*").alias("row_count"), *non_null_counts)


def compute_overwrite_loss(snapshots: DataFrame) -> DataFrame:
    """Measure the documents and broadcasts each station would lose in an index keyed only by station and poll time."""
    last_write_seq = F.max("seq").over(
        Window.partitionBy("snapshot_time", "station_id")
    )
    return (
        snapshots.groupBy(*DOCUMENT_KEY)
        .agg(F.max("seq").alias("seq"))
        .withColumn("survives", F.col("seq") == last_write_seq)
        .groupBy(*BROADCAST_KEY)
        .agg(F.count("*").alias("documents"), F.count_if("survives").alias("survivors"))
        .groupBy("station_id")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("survivors").alias("survivors"),
            (1 - F.sum("survivors") / F.sum("documents")).alias("lost_share"),
            F.count("*").alias("broadcasts"),
            F.count_if(F.col("survivors") == 0).alias("broadcasts_lost"),
        )
    )
